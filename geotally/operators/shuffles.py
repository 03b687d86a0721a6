"""Shuffles whose tasks stay equally large, however large the input is."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups.
TASK_ROWS = 1_000_000


def spread_by(rows: DataFrame, *keys: str, count: int) -> DataFrame:
    """Bring rows of equal keys together, in as many parts as ``count`` rows need.

    Grouping by these keys and others afterwards takes no further shuffle, and
    holds the groups of one part only.  Grouped where they are read, rows would
    take memory by the size of the files' splits, which hold many rows when
    they compress well.  Give no floating-point keys: a grouping compares them
    in another form and shuffles again.
    """
    return rows.repartition(max(1, -(-count // TASK_ROWS)), *keys)
