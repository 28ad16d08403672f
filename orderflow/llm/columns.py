"""Names for columns that an operator needs for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
