"""Place key texts and 64-bit place ids.

A place id is the FarmHash Fingerprint64 of a key text built from the
place's names.  Levels are concatenated with no separator and a missing
level counts as empty text, so different level layouts can share a text
(and an id); a null country leaves the text, and so the id, null.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geotally.functions.farmhash import fingerprint64_array


def mobility_key_text() -> Column:
    """sub_region_1 || sub_region_2 || country_region, null levels empty."""
    return F.concat(
        F.coalesce(F.col("sub_region_1"), F.lit("")),
        F.coalesce(F.col("sub_region_2"), F.lit("")),
        F.col("country_region"),
    )


def case_key_text() -> Column:
    """province_state || country_region at province grain, null province empty."""
    return F.concat(F.coalesce(F.col("province_state"), F.lit("")), F.col("country_region"))


@F.arrow_udf(LongType())
def _farm_fingerprint_udf(texts: pa.Array) -> pa.Array:
    return fingerprint64_array(texts)


def farm_fingerprint(text: Column) -> Column:
    """Signed FarmHash Fingerprint64 of the text's UTF-8 bytes; null stays null.

    Runs as an Arrow-batched UDF that hashes each distinct text of a batch
    once, so the Python cost follows the number of places per batch.
    """
    return _farm_fingerprint_udf(text)

