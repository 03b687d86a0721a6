"""Row functions: transforms that a caller writes for one row at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_ROWS = 10_000
COMBINED_AREA = "Combined Statistical Area of "


def map_rows(df: DataFrame, function: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """All rows that ``function`` gives for the rows of ``df``, under the declared ``schema``.

    The function takes a row as a dict and returns any number of dicts; columns
    they lack are null.  Rows travel in Arrow batches, and however many a row
    gives, they are passed on in batches of bounded length.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = chain.from_iterable(function(row) for batch in batches for row in batch.to_pylist())
        while rows := list(islice(given, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, target)

    return df.mapInArrow(work, schema)


def split_combined_area(place: dict) -> list[dict]:
    """A row for each member of a combined statistical area; other places as they are, and none without a country."""
    if place["country_region"] is None:
        return []
    area = place["sub_region_2"] or ""
    if not area.startswith(COMBINED_AREA):
        return [place]
    return [place | {"sub_region_2": name} for name in area.removeprefix(COMBINED_AREA).split(" and ")]
