"""Generate annotated sentences to train the span model when no labeled data is available. All values are synthetic."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from citygrain.llm.columns import let
from citygrain.llm.pii_spans import CUES, extract_digits, luhn_sum

# Each template placeholder is replaced by a random character from its set. A trailing "!" becomes the Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": "0123456789abcdef",
}

# Value formats for each kind of PII. The None key holds hard negatives that only resemble PII.
VALUE_TEMPLATES = {
    "email": (
        "????.???@????.com",
        "??é???@???ü??.de",
        "?????## @ ?????.org",
        "????.????[at]?????[dot]com",
        "????? (at) ???? (dot) co (dot) uk",
        "??????{at}??????.net",
        "???? at ?????? dot com",
        "???.????? AT ???? DOT fr",
    ),
    "ip": (
        "1##.%#.1##.%",
        "%#[.]1##[.]%[.]%#",
        "1##.1##.%#[.]1##",
        "%# dot % dot 1## dot %#",
        "2^^^:^^^^:^^^^:^^^:^^^^:^^:^^^^:^^^^",
        "2^^^:^^^::^^^^:^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^:^^::^",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "################",
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "1-8##-%##-####",
        "+1 (###) %##-####",
        "+4# %# #### ####",
        "004# %## #######",
        "0%# #### ####",
        "0%## ######",
        "0%#/%######",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
    ),
    None: (
        "????@%.#.#",
        "icon@%x.png",
        "%# @ %.##",
        "%##.%##.9##.###",
        "1#.#.%#.9##",
        "%.#.#.#.#.#",
        "1#:3#:4#",
        "^^:^^:^^",
        "20##-0%-1#",
        "20##-0%-2# 1#:3#",
        "1#.0%.19##",
        "0%/2#/20##",
        "19##-20##",
        "19## 19## 20## 20##",
        "978-#-###-#####-#",
        "978##########",
        "1############",
        "1##################",
        "%#############",
        "%######",
        "%########",
        "%# ### ###",
        "%.###.###",
        "%.##############",
        "%#.######",
        "% %# % %## %# %",
        "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
        "^^a################f^^",
        "^^^c##########",
    ),
}

# Ambiguous formats whose label depends only on the preceding cue word.
CUED_VALUE_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###"),
    None: ("%###############", "%##-###-####"),
}

# Templates for the text surrounding a value, excluding cue words.
PREFIXES = ("", "", "????? ", "?? ???? ", "????, ", "???: ", "????. ??? ", '??? "')
SEPARATORS = (" ", ": ", " is ", " no. ", " ?? ")
SUFFIXES = ("", "", ".", ",", " ????", " ?? ???.", ";")


def generate_synthetic_texts(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows, each with a ``text`` containing two values and the ``spans`` of any that are PII."""
    cases = []
    for kind, templates in VALUE_TEMPLATES.items():
        cue_prefixes = [
            cue + separator for cue in CUES[kind] for separator in SEPARATORS
        ]
        cases += [
            {"kind": kind, "form": template, "leads": prefixes}
            for template in templates
            for prefixes in (PREFIXES, cue_prefixes)
        ]
        cases += [
            {"kind": kind, "form": template, "leads": cue_prefixes}
            for template in CUED_VALUE_TEMPLATES.get(kind, ())
        ]
    cases += [
        {"kind": None, "form": template, "leads": PREFIXES}
        for template in CUED_VALUE_TEMPLATES["phone"]
    ]
    cases = from_json(
        lit(json.dumps(cases)),
        "array<struct<kind: string, form: string, leads: array<string>>>",
    )

    def build_mention(hash_key: Column) -> Column:
        case = _choose_by_hash(cases, hash_key, "case")
        value = let(_fill_template(case["form"], hash_key, "value"), _with_check_digit)
        prefix = _fill_template(
            _choose_by_hash(case["leads"], hash_key, "lead"), hash_key, "lead"
        )
        suffix = _fill_template(
            _choose_by_hash(lit(list(SUFFIXES)), hash_key, "tail"), hash_key, "tail"
        )
        return struct(
            case["kind"].alias("kind"),
            length(prefix).alias("start"),
            (length(prefix) + length(case["form"])).alias("end"),
            concat(prefix, value, suffix).alias("text"),
        )

    def to_span(mention: Column, index: Column) -> Column:
        offset = index * (length(col("mentions")[0]["text"]) + 1)
        return struct(
            mention["kind"].alias("kind"),
            *[(mention[name] + offset).alias(name) for name in ("start", "end")],
        )

    hash_keys = array(*[xxhash64(lit(seed), "id", lit(index)) for index in range(2)])
    df = spark.range(count).select(
        transform(hash_keys, build_mention).alias("mentions")
    )
    spans = F.filter(
        transform("mentions", to_span), lambda span: span["kind"].isNotNull()
    )
    return df.select(
        array_join("mentions.text", " ").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(options: Column, hash_key: Column, salt: str) -> Column:
    return options[pmod(xxhash64(hash_key, lit(salt)), size(options))]


def _fill_template(template: Column, hash_key: Column, salt: str) -> Column:
    def fill_placeholder(symbol: Column, position: Column) -> Column:
        options = [
            when(symbol == key, lit(list(characters)))
            for key, characters in PLACEHOLDERS.items()
        ]
        return _choose_by_hash(
            coalesce(*options, array(symbol)), xxhash64(hash_key, position), salt
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    check_digit = pmod(-luhn_sum(concat(extract_digits(value), lit("0"))), lit(10))
    return replace(value, lit("!"), check_digit.cast("string"))
