"""Plain forms of place names, in which the feeds' spellings of one place agree."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def plain_names(names: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Lower case without accents, single spaces; empty names become null.

    The names of a batch repeat a lot, so each different one is worked out once.
    """
    if isinstance(names, pa.ChunkedArray):
        names = names.combine_chunks()
    coded = names.dictionary_encode()
    plain = pc.utf8_normalize(pc.utf8_lower(coded.dictionary), "NFD")
    plain = pc.replace_substring_regex(plain, r"\p{Mn}+", "")
    plain = pc.utf8_trim(pc.replace_substring_regex(plain, r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]+", " "), " ")
    plain = pc.if_else(pc.equal(plain, ""), None, plain)
    return plain.take(coded.indices)


@F.arrow_udf(StringType())
def _plain_name_udf(names: pa.Array) -> pa.Array:
    return plain_names(names)


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without accents and needless white space; null if nothing is left."""
    return _plain_name_udf(name)
