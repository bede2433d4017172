"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """96 bits that stand for a text, so that rows can be matched without an id of their own."""
    return F.struct(F.xxhash64(text).alias("key"), F.hash(text).alias("check"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def ascii_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters a-z and characters beyond ASCII; a null text has none."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.expr("cast(array() as array<string>)"))
