"""Normalization and keyword matching for names and free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    when,
)

from citygrain.functions.arithmetic import any_of

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PUNCTUATION = r"(?U)[^\p{L}\p{N}_\s]+"
_SPACE_RUN = r"(?U)\s+"


def lower_case(text: Column) -> Column:
    """Lowercase using the root locale. Plain ``lower`` depends on each machine's locale for non-ASCII text."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def display_name(name: Column) -> Column:
    """Trim leading and trailing whitespace from a name, preserving nulls."""
    return btrim(name.cast("string"), lit(WHITE_SPACE))


def normalize_text(name: Column) -> Column:
    """Normalize a name for matching: trim, lowercase, remove punctuation and collapse whitespace.

    Null becomes ``''``. Trimming runs first, so ``'Dock 9 !'`` keeps a trailing space. Accents are not folded.
    """
    lowercased = lower_case(coalesce(display_name(name), lit("")))
    return regexp_replace(regexp_replace(lowercased, _PUNCTUATION, ""), _SPACE_RUN, " ")


def to_search_text(fields: Column) -> Column:
    """Concatenate and lowercase an array of strings, skipping nulls. The delimiter prevents matches across fields."""
    return lower_case(concat_ws(" | ", fields))


def classify_keywords(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a keyword that occurs in ``text``, or ``default`` if none matches.

    ``text`` is evaluated once per keyword, so pass a column reference rather than a computed expression.
    """
    matches = [
        when(any_of(map(text.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return coalesce(*matches, lit(default))
