"""Operators on quote tables (an author column and a text column)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import has_two_utf16_units


def valid_records(df: DataFrame, name: str = "name") -> DataFrame:
    """Keep records whose author is not null and has two or more UTF-16 units.

    Names stay exact bytes: no trimming and no case folding.  Null or empty
    text is kept; such a record counts as a quote with no words.
    """
    return df.where(F.col(name).isNotNull() & has_two_utf16_units(F.col(name)))
