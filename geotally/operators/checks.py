"""Data checks: counts, key listings, collisions, conflicts, repeats and rule violations.

Checks read the raw feeds or model outputs and return small result tables.
Where a check needs place ids only for display, the rows to show are
chosen first and hashed afterwards: the id is a function of the place
names, so rows tied on names are tied on ids too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.cleanse import rename_us
from geotally.functions.dates import utc_midnight
from geotally.functions.keys import case_key_text, farm_fingerprint, mobility_key_text
from geotally.operators.model import strict_integer
from geotally.operators.shuffles import spread_by
from geotally.sources.feeds import MOBILITY_MEASURES, MOBILITY_SHORT_MEASURES


def mobility_key_listing(mobility: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` keyed mobility rows sorted by place names (then id)."""
    order = [F.col(c).asc_nulls_first() for c in ("sub_region_1", "sub_region_2", "country_region")]
    first = mobility.select("sub_region_1", "sub_region_2", "country_region").orderBy(*order).limit(n)
    return first.select(farm_fingerprint(mobility_key_text()).alias("id"), "sub_region_1", "sub_region_2",
                        "country_region").orderBy(*order, F.col("id").asc_nulls_first())


def case_key_listing(cases: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` keyed case rows sorted by province and country (then id)."""
    order = [F.col(c).asc_nulls_first() for c in ("province_state", "country_region")]
    first = cases.select("province_state", "country_region").orderBy(*order).limit(n)
    return first.select(farm_fingerprint(case_key_text()).alias("id"), "province_state",
                        "country_region").orderBy(*order, F.col("id").asc_nulls_first())


def date_extremes(mobility: DataFrame, n: int = 5) -> DataFrame:
    """The mobility fact's ``n`` earliest and ``n`` latest rows by date.

    Only rows on or before the n-th earliest date (on or after the n-th
    latest) can be shown, so only those are hashed for the id tie-breaker.
    """
    fact_cols = [F.col(raw).alias(short) for raw, short in MOBILITY_MEASURES]
    base = mobility.select("sub_region_1", "sub_region_2", "country_region", "date", *fact_cols)
    ends = []
    for end, ascending in (("first", True), ("last", False)):
        date_order = F.col("date").asc() if ascending else F.col("date").desc()
        bound = base.select("date").orderBy(date_order).limit(n).agg(
            (F.max if ascending else F.min)("date")).scalar()
        near = base.where(F.col("date") <= bound if ascending else F.col("date") >= bound)
        keyed = near.select(farm_fingerprint(mobility_key_text()).alias("location_id"), "date",
                            *MOBILITY_SHORT_MEASURES)
        order = [date_order, F.col("location_id").asc_nulls_first(),
                 *[F.col(m).asc_nulls_first() for m in MOBILITY_SHORT_MEASURES]]
        top = keyed.orderBy(*order).limit(n)
        # The window sees only the n rows left after the limit.
        ends.append(top.select(F.lit(end).alias("end"),
                               F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                               "location_id", "date", *MOBILITY_SHORT_MEASURES))
    return ends[0].unionByName(ends[1])


def mobility_key_collisions(location_dim: DataFrame) -> DataFrame:
    """Non-null ids with two or more location rows."""
    return (location_dim.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("location_rows"),
                 F.count_distinct(F.struct("sub_region_1", "sub_region_2")).alias("places"),
                 F.count_distinct("country_region_code").alias("codes"))
            .where(F.col("location_rows") >= 2))


def country_code_conflicts(mobility: DataFrame) -> DataFrame:
    """Country names found under two or more codes, with their sorted codes and row count."""
    return (mobility.where(F.col("country_region").isNotNull())
            .groupBy("country_region")
            .agg(F.sort_array(F.collect_set("country_region_code")).alias("codes"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("codes") >= 2))


def county_name_conflicts(county: DataFrame) -> DataFrame:
    """Integer county codes carrying two or more names, names sorted."""
    return (county.select(strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
                          "county_name")
            .groupBy("county_fips_code")
            .agg(F.sort_array(F.collect_set("county_name")).alias("names"))
            .where(F.size("names") >= 2))


def unmatched_countries(cases: DataFrame, mobility: DataFrame) -> DataFrame:
    """Country names present in only one of the cleaned case and the mobility feeds."""
    case_names = cases.select(rename_us(F.col("country_region")).alias("country_region"),
                              F.lit("cases").alias("feed"))
    mob_names = mobility.select("country_region", F.lit("mobility").alias("feed"))
    both = case_names.unionByName(mob_names).where(F.col("country_region").isNotNull()).distinct()
    return (both.groupBy("country_region")
            .agg(F.count(F.lit(1)).alias("_feeds"), F.min("feed").alias("feed"))
            .where(F.col("_feeds") == 1).select("country_region", "feed"))


def repeat_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's rows, distinct rows and repeated rows.

    Copies are brought together first, so that a task holds the distinct rows
    of its part only, however large the table is.
    """
    exact = [name for name, kind in df.dtypes if kind not in ("float", "double")]
    copies = spread_by(df, *(exact or df.columns), count=df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules; a null condition breaks nothing."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def validate_case_feed(cases: DataFrame) -> DataFrame:
    """One row per (case row, rule it breaks)."""
    counts = ["confirmed", "deaths", "recovered", "active"]
    midnight = utc_midnight(F.col("date"))
    checks = [
        ("negative_count", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts])),
        ("deaths_exceed_confirmed", F.col("deaths") > F.col("confirmed")),
        ("null_country", F.col("country_region").isNull()),
        ("bad_coordinates", (F.col("latitude") < -90) | (F.col("latitude") > 90)
         | (F.col("longitude") < -180) | (F.col("longitude") > 180)),
        ("bad_fips", F.col("fips").isNotNull() & ~F.col("fips").rlike(r"^[0-9]{5}\z")),
        ("published_before_date", F.col("last_update") < midnight),
    ]
    return cases.select("province_state", "country_region", "admin2", "date", "last_update",
                        F.explode(_rules(checks)).alias("rule"))


def validate_county_feed(county: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per (county row, rule it breaks)."""
    known = codes.select(F.col("code").alias("_code"), F.lit(True).alias("_known"))
    flagged = county.join(known, F.col("state") == F.col("_code"), "left")
    code = F.col("county_fips_code")
    checks = [
        ("bad_county_code", code.isNotNull() & ~code.rlike(r"^[0-9]{1,5}\z")),
        ("bad_state_code", F.col("state").isNotNull() & F.col("_known").isNull()),
        ("state_code_mismatch", code.rlike(r"^[0-9]{5}\z") & (F.substring(code, 1, 2) != F.col("state_fips_code"))),
        ("deaths_exceed_confirmed", F.col("deaths") > F.col("confirmed_cases")),
        ("negative_count", (F.col("confirmed_cases") < 0) | (F.col("deaths") < 0)),
    ]
    return flagged.select("county_fips_code", "county_name", "state", "date",
                          F.explode(_rules(checks)).alias("rule"))
