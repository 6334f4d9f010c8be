"""Words of a text, as every operator of this package counts them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters
# (space, tab, line feed, vertical tab, form feed, carriage return).
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or wordless text."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.split(trimmed, SPACE_CLASS + "+")).otherwise(F.array().cast("array<string>"))
