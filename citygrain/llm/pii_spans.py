"""Column expressions that extract PII spans with strict rules and candidate spans with high-recall patterns.

A span has ``kind``, ``start`` and ``end`` (exclusive), with offsets in code points. Every pattern runs in linear time
and constant stack space, even on arbitrarily long runs of digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from citygrain.functions.arithmetic import any_of
from citygrain.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# Cue words that typically precede each kind of PII. The None key holds cues for non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "login from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "paid with",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    None: (
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "version",
        "build",
        "ref",
        "sku",
        "total",
        "timestamp",
    ),
}

_CONTEXT_CHARS = 24

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ANY_LOCAL = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]"
_SPELLED_DOT = r"(?: (?:dot|DOT) | ?[\[({](?:dot|DOT|\.)[\])}] ?)"
_DOT = rf"(?:\.|{_SPELLED_DOT})"
_AT = rf"(?: ?@ ?| ?[\[({{](?:at|AT)[\])}}] ?| (?:at|AT) (?={_ANY_LABEL}++{_SPELLED_DOT}))"
_YEAR = r"\b(?:19|20)[0-9]{2}\b"
_DATE = "(?:19|20)[0-9]{2}[./-][01]?[0-9][./-]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(12, 19) & (luhn_sum(digits) % 10 == 0),
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, "[^0-9]+"), lambda octet: octet.rlike(f"^{_OCTET}$"))


class Rule(NamedTuple):
    """A detection rule with a regex ``pattern`` and a ``passes`` validator.

    Matches are leftmost and non-overlapping. A match that fails validation is not retried.
    """

    kind: str
    pattern: str
    passes: Callable[[Column], Column]


STRICT_RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        isnotnull,
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Rule("card", "[0-9](?:[ -]?[0-9])++", _is_card),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
)

# High-recall patterns: obfuscated and non-ASCII addresses, IPv6, mistyped card numbers and national phone formats.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<!{_ANY_LOCAL}){_ANY_LOCAL}++{_AT}{_ANY_LABEL}++(?:{_DOT}{_ANY_LABEL}++)++",
    ),
    ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?!\w)"),
    (
        "card",
        r"(?<![0-9])(?:[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?|[0-9]{12,19})(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
)


def may_contain_pii(text: Column) -> Column:
    """Return a cheap prefilter that is false only if no strict rule or candidate pattern can match."""
    return text.rlike(r"[0-9:@\])}]") | text.contains(" dot ") | text.contains(" DOT ")


def _find_matches(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Return the spans matching each pattern, with the matched ``value`` and its ``before`` and ``after`` context.

    Spark returns the matches and the gaps between them without offsets, so offsets come from their cumulative lengths.
    """

    def split_on_pattern(kind: str, pattern: str) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        parts = struct(
            lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(text.rlike(pattern), parts)

    def to_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                parts["kind"].alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    return flatten(
        transform(array_compact(array(*starmap(split_on_pattern, patterns))), to_spans)
    )


def strict_spans(text: Column) -> Column:
    """Return the spans that satisfy a strict rule. Spans of different kinds may overlap."""

    def is_valid(span: Column) -> Column:
        return any_of(
            (span["kind"] == rule.kind) & rule.passes(span["value"])
            for rule in STRICT_RULES
        )

    return F.filter(
        _find_matches(text, [(rule.kind, rule.pattern) for rule in STRICT_RULES]),
        is_valid,
    )


def candidate_spans(text: Column) -> Column:
    """Return the matches of all candidate patterns, each with an integer ``features`` array. Spans may overlap."""
    return transform(
        _find_matches(text, CANDIDATE_PATTERNS),
        lambda span: span.withField("features", _features(span)),
    )


def _features(span: Column) -> Column:
    value = span["value"]
    before = lower(span["before"])
    after = lower(span["after"])
    count_patterns = (
        "[0-9]",
        r"\p{L}",
        "[0-9]+",
        r"\.",
        "-",
        " ",
        ":",
        "::",
        "/",
        "@",
        r"[\[({]",
        "^0",
        r"^\+",
        _DATE,
        _YEAR,
    )
    length_patterns = ("[0-9]+", r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++$")
    format_features = [
        *[span["kind"] == kind for kind in KINDS],
        *[regexp_count(value, lit(pattern)) for pattern in count_patterns],
        *[length(regexp_extract(value, pattern, 0)) for pattern in length_patterns],
        length(value),
        _is_card(value),
        _has_valid_octets(value),
    ]
    context_features = [
        *[
            before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")
            for cues in CUES.values()
        ],
        before.rlike(r"(?:[\p{L}\p{N}_/#$€£]|[0-9][.,-])\z"),
        after.rlike(
            r"^(?:[\p{L}\p{N}_/]|[.,:-][0-9]| ?(?:€|eur|usd|km|kg|bytes)(?!\p{L}))"
        ),
    ]
    return array(
        *[feature.cast("int") for feature in (*format_features, *context_features)]
    )
