"""Text as it compares across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"


def stripped(text: Column) -> Column:
    """Text without white space around it; NULL stays NULL."""
    return F.btrim(text, F.lit(WHITE_SPACE))
