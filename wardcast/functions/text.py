"""Helpers for searching and parsing clinical free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def contains_ignore_case(text: Column | str, term: str) -> Column:
    """Return whether the text contains ``term``, ignoring case for ASCII letters only."""
    # Checking the byte length needs no decoding and skips the regex search for most rows.
    return (F.octet_length(text) >= len(term)) & F.rlike(
        text, F.lit("(?i)" + re.escape(term))
    )


def parse_leading_number(text: Column | str) -> Column:
    """Parse the leading decimal number: ``'120/80'`` gives 120 and ``'27,5'`` gives 27.

    Text without a leading number, such as ``'refused'``, gives 0. Nulls are preserved.
    """
    number = F.regexp_substr(text, F.lit(_LEADING_NUMBER)).cast("double")
    return F.when(F.isnotnull(text), F.coalesce(number, F.lit(0.0)))
