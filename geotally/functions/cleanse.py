"""Name cleansers that make the feeds joinable by place name.

All three are column expressions or a join to the small state-code lookup,
so they run inside generated JVM code with no Python worker.  The lookup
join carries no hint: the planner broadcasts the lookup when its size
estimate (from the file size) is below the broadcast threshold, which a
table of two-letter codes always is, and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only country spelling the worldwide case feed renames.
US_SHORT = "US"
US_LONG = "United States"

# A county label is split on exactly this separator.
LABEL_SEPARATOR = ", "


def replace_exact(column: Column, old: str, new: str) -> Column:
    """``new`` where the value equals ``old`` exactly; every other value, null included, kept."""
    return F.when(column == F.lit(old), F.lit(new)).otherwise(column)


def rename_us(column: Column) -> Column:
    """Country 'US' becomes 'United States'; 'us', 'USA' and null are unchanged."""
    return replace_exact(column, US_SHORT, US_LONG)


def _lookup(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("code").alias("_lookup_code"), F.col("name").alias("_lookup_name"))


def with_state_name(df: DataFrame, code_col: str, codes: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the name ``codes`` gives ``code_col``, exact match, null on a miss.

    A left join to the lookup; codes are unique, so no row is repeated
    and the row count is kept.
    """
    joined = df.join(_lookup(codes), F.col(code_col) == F.col("_lookup_code"), "left")
    return joined.withColumn(out_col, F.col("_lookup_name")).drop("_lookup_code", "_lookup_name")


def split_county_label(df: DataFrame, label_col: str, codes: DataFrame,
                       county_col: str = "city_county") -> DataFrame:
    """Split labels such as 'Travis, TX' into county and full state name.

    With two or more parts on ', ' the county is the first part and the
    state the lookup of the second (null on a miss); later parts are
    ignored.  A label with one part keeps its text and gets a null county.
    """
    parts = F.split(F.col(label_col), LABEL_SEPARATOR, -1)
    many = F.size(parts) > 1
    staged = (
        df.withColumn("_label_many", F.coalesce(many, F.lit(False)))
        .withColumn(county_col, F.when(F.col("_label_many"), F.get(parts, 0)))
        .withColumn("_label_code", F.when(F.col("_label_many"), F.get(parts, 1)))
    )
    named = with_state_name(staged, "_label_code", codes, "_label_state")
    return named.withColumn(
        label_col,
        F.when(F.col("_label_many"), F.col("_label_state")).otherwise(F.col(label_col)),
    ).drop("_label_many", "_label_code", "_label_state")
