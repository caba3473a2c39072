"""Shared column expressions on text: splitting into words and lower-casing A to Z."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as the word operators mean it: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x09-\x0D\x20]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is.

    Pure ASCII text takes the faster built-in ``lower``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words between ``separators`` (a regular expression); NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def count_words(text: Column) -> Column:
    """How many white-space separated words ``text`` has (``bigint``; NULL text: 0)."""
    return F.size(split_words(text)).cast("bigint")
