"""Model building jobs: key the feeds, split them into dimensions and facts,
cleanse the dimensions, and publish the analysis views.

Each job is a function of (spark, feeds folder).  Jobs that store tables
write them into a catalog namespace owned by the input folder (see
``geotally.session.namespace_for``), replace earlier contents and return the
stored table, so reruns and restarts never double rows.  Downstream steps
read the stored upstream table, which keeps the Python hash to a single
pass over the feed and cuts lineage between steps.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.keys import case_key_text, farm_fingerprint, mobility_key_text
from geotally.functions.rows import map_rows, split_combined_area
from geotally.operators import model as M
from geotally.session import job_folder, namespace_for
from geotally.sources import feeds
from geotally.sources.sinks import create_namespace, dump_records, run_stamp, write_table

log = logging.getLogger(__name__)

CLEAN_CASE_LOCATION_SCHEMA = "id bigint, province_state string, country_region string"
CLEAN_US_LOCATION_SCHEMA = "id bigint, city_county string, province_state string"
CLEAN_STATE_SCHEMA = "state_fips_code bigint, state string"
MOBILITY_LOCATION_SCHEMA = "id bigint, country_region_code string, sub_region_1 string, sub_region_2 string, country_region string"

# The fourteen modeled tables in lineage order.
MODEL_TABLES = [
    "mobility_keyed", "mobility_location", "mobility_event",
    "cases_keyed", "cases_location_detail", "cases_location", "cases_us_location", "cases_report",
    "cases_location_clean", "cases_us_location_clean",
    "county_dim", "state_dim", "county_report", "state_dim_clean",
]


@dataclass
class ModelRun:
    """What a model job stored: table identifiers and rows by name, and how many rows have no id."""

    namespace: str
    tables: dict[str, str] = field(default_factory=dict)
    stored: dict[str, DataFrame] = field(default_factory=dict)
    null_id_count: int | None = None


def _ns(spark: SparkSession, base_dir: str, namespace: str | None) -> str:
    ns = namespace or namespace_for(base_dir)
    create_namespace(spark, ns)
    return ns


def _store(run: ModelRun, df: DataFrame, name: str, schema: str | None = None) -> DataFrame:
    stored = write_table(df, run.namespace, name, schema)
    run.tables[name], run.stored[name] = f"`{run.namespace}`.`{name}`", stored
    return stored


# --- unstored views of the model (one plan each) ---------------------------

def key_mobility_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mobility row with its FarmHash place id."""
    return M.key_mobility_rows(feeds.mobility_report(spark, base_dir))


def mobility_location_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mobility location dimension.

    The distinct place rows are found first and hashed afterwards, so the
    Python hash runs over places rather than over daily rows.
    """
    mob = feeds.mobility_report(spark, base_dir)
    places = mob.select("country_region_code", "sub_region_1", "sub_region_2", "country_region").distinct()
    return places.select(farm_fingerprint(mobility_key_text()).alias("id"), *places.columns)


def key_case_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case row with its province-grain FarmHash id."""
    return M.key_case_rows(feeds.case_summary(spark, base_dir))


def case_location_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed case locations; hashed after deduplication."""
    cases = feeds.case_summary(spark, base_dir)
    cols = [c for c in M.CASE_DETAIL_COLUMNS if c != "id"]
    places = cases.select(*cols).distinct()
    return places.select(farm_fingerprint(case_key_text()).alias("id"), *cols)


def case_location_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case locations at province grain."""
    places = feeds.case_summary(spark, base_dir).select("province_state", "country_region").distinct()
    return places.select(farm_fingerprint(case_key_text()).alias("id"), "province_state", "country_region")


def case_us_location_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case locations whose raw country is exactly 'US'."""
    places = (feeds.case_summary(spark, base_dir).where(F.col("country_region") == "US")
              .select("province_state", "country_region").distinct())
    return places.select(farm_fingerprint(case_key_text()).alias("id"), "province_state")


def county_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.county_dim(feeds.county_summary(spark, base_dir))


def state_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.state_dim(feeds.county_summary(spark, base_dir))


def farmhash_place_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct key texts of both feeds with their FarmHash ids."""
    mob = feeds.mobility_report(spark, base_dir).select(
        F.lit("mobility").alias("feed"), mobility_key_text().alias("key_text"))
    cases = feeds.case_summary(spark, base_dir).select(
        F.lit("cases").alias("feed"), case_key_text().alias("key_text"))
    texts = mob.unionByName(cases).where(F.col("key_text").isNotNull()).distinct()
    return texts.select("feed", "key_text", farm_fingerprint(F.col("key_text")).alias("id"))


# --- stored model ----------------------------------------------------------

def build_mobility_model(spark: SparkSession, base_dir: str, namespace: str | None = None) -> ModelRun:
    """Store mobility_keyed, mobility_location and mobility_event."""
    run = ModelRun(_ns(spark, base_dir, namespace))
    keyed = _store(run, M.key_mobility_rows(feeds.mobility_report(spark, base_dir)), "mobility_keyed")
    _store(run, M.mobility_location_dim(keyed), "mobility_location")
    _store(run, M.mobility_fact(keyed), "mobility_event")
    run.null_id_count = keyed.where(F.col("id").isNull()).count()
    log.warning("mobility_keyed rows without an id: %d", run.null_id_count)
    return run


def build_case_model(spark: SparkSession, base_dir: str, namespace: str | None = None) -> ModelRun:
    """Store cases_keyed, the three case location dimensions and cases_report."""
    run = ModelRun(_ns(spark, base_dir, namespace))
    keyed = _store(run, M.key_case_rows(feeds.case_summary(spark, base_dir)), "cases_keyed")
    detail = _store(run, M.case_location_detail(keyed), "cases_location_detail")
    _store(run, M.case_location_dim(detail), "cases_location")
    _store(run, M.case_us_location_dim(keyed), "cases_us_location")
    _store(run, M.case_fact(keyed), "cases_report")
    run.null_id_count = keyed.where(F.col("id").isNull()).count()
    log.warning("cases_keyed rows without an id: %d", run.null_id_count)
    return run


def build_county_model(spark: SparkSession, base_dir: str, namespace: str | None = None) -> ModelRun:
    """Store county_dim, state_dim and county_report; a non-integer code fails the job."""
    run = ModelRun(_ns(spark, base_dir, namespace))
    county = feeds.county_summary(spark, base_dir)
    _store(run, M.county_dim(county), "county_dim")
    _store(run, M.state_dim(county), "state_dim")
    _store(run, M.county_fact(county), "county_report")
    return run


def model_mobility_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the mobility model and return the stored mobility fact."""
    run = build_mobility_model(spark, base_dir)
    return run.stored["mobility_event"]


def model_case_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the case model and return the stored case fact."""
    run = build_case_model(spark, base_dir)
    return run.stored["cases_report"]


def model_county_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the county model and return the stored county fact."""
    run = build_county_model(spark, base_dir)
    return run.stored["county_report"]


# --- cleansing jobs ----------------------------------------------------------

@dataclass
class CleanseStep:
    """One cleanser: the stored input it reads, its transform and its output table."""

    source_table: str
    output_table: str
    schema: str
    transform: Callable[[DataFrame, DataFrame], DataFrame]  # (dimension, state codes) -> cleaned
    trial_filter: str | None = None  # optional SQL predicate on the trial input


CLEANSERS = {
    "country": CleanseStep("cases_location", "cases_location_clean", CLEAN_CASE_LOCATION_SCHEMA,
                           lambda df, codes: M.clean_case_locations(df),
                           "country_region = 'US'"),
    "us_label": CleanseStep("cases_us_location", "cases_us_location_clean", CLEAN_US_LOCATION_SCHEMA,
                            M.clean_us_locations),
    "state_code": CleanseStep("state_dim", "state_dim_clean", CLEAN_STATE_SCHEMA, M.clean_state_dim),
}


def run_cleanser(spark: SparkSession, base_dir: str, cleanser: str | CleanseStep, namespace: str | None = None,
                 stamp: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Cleanse one dimension: write the declared-schema table, dump it, return it.

    ``cleanser`` is the name of a built-in one or a step of the caller's own.
    It reads ``source`` or, by default, the step's stored table.  The dump goes to ``<job folder>/output/<run stamp>/<table>`` as JSON lines.
    """
    step = cleanser if isinstance(cleanser, CleanseStep) else CLEANSERS[cleanser]
    ns = _ns(spark, base_dir, namespace)
    codes = feeds.state_codes(spark, base_dir)
    cleaned = step.transform(spark.table(f"`{ns}`.`{step.source_table}`") if source is None else source, codes)
    stored = write_table(cleaned, ns, step.output_table, step.schema)
    folder = f"{job_folder(spark, base_dir, 'cleanse')}/output/{stamp or run_stamp()}/{step.output_table}"
    dump_records(stored, folder)
    return stored


def clean_case_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename 'US' in the case location dimension; write and dump the result."""
    return run_cleanser(spark, base_dir, "country", source=case_location_dim(spark, base_dir))


def clean_us_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split 'County, ST' labels of the US dimension; write and dump the result."""
    return run_cleanser(spark, base_dir, "us_label", source=case_us_location_dim(spark, base_dir))


def clean_state_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expand state codes of the state dimension; write and dump the result."""
    return run_cleanser(spark, base_dir, "state_code", source=state_dim(spark, base_dir))


def trial_cleanse(spark: SparkSession, base_dir: str, cleanser: str | CleanseStep = "country", n: int = 20,
                  namespace: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Run a cleanser on at most ``n`` rows ahead of the full run.

    Dumps the trial input and output rows and writes the separate table
    ``<output>_trial``.  The country cleanser's trial input is restricted
    to rows whose country is exactly 'US'.
    """
    step = cleanser if isinstance(cleanser, CleanseStep) else CLEANSERS[cleanser]
    ns = _ns(spark, base_dir, namespace)
    source = spark.table(f"`{ns}`.`{step.source_table}`") if source is None else source
    if step.trial_filter is not None:
        source = source.where(step.trial_filter)
    sample = source.limit(n)
    stamp = run_stamp()
    folder = f"{job_folder(spark, base_dir, 'trial')}/output/{stamp}"
    trial_input = write_table(sample, ns, f"{step.output_table}_trial_input")
    dump_records(trial_input, f"{folder}/{step.source_table}_input")
    cleaned = step.transform(trial_input, feeds.state_codes(spark, base_dir))
    stored = write_table(cleaned, ns, f"{step.output_table}_trial", step.schema)
    dump_records(stored, f"{folder}/{step.output_table}_trial")
    return stored


def row_cleanser(function: Callable[[dict], Iterable[dict]], schema: str, source_table: str, output_table: str) -> CleanseStep:
    """A cleanser made of a caller's function, which gives any number of rows for one row."""
    return CleanseStep(source_table, output_table, schema, lambda df, codes: map_rows(df, function, schema))


def cleanse_rows(spark: SparkSession, base_dir: str, function: Callable[[dict], Iterable[dict]], schema: str, source: DataFrame,
                 source_table: str, output_table: str, trial_rows: int = 20) -> DataFrame:
    """Run a caller's row function over ``source``: a trial on a few rows first, then all of them.

    Both runs dump and store what they give, the trial also what it was given.
    A function that fails does so in the trial, before anything else is written.
    """
    step = row_cleanser(function, schema, source_table, output_table)
    trial_cleanse(spark, base_dir, step, trial_rows, source=source)
    return run_cleanser(spark, base_dir, step, source=source)


def custom_cleanse_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mobility location dimension with combined statistical areas split into their members."""
    return cleanse_rows(spark, base_dir, split_combined_area, MOBILITY_LOCATION_SCHEMA, mobility_location_dim(spark, base_dir),
                        "mobility_location", "mobility_location_split")


def trial_cleanse_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial of the country cleanser on 20 'US' rows of the case dimension."""
    return trial_cleanse(spark, base_dir, "country", 20, source=case_location_dim(spark, base_dir))


def mobility_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mobility fact computed from the feed, without storing it."""
    return M.mobility_fact(M.key_mobility_rows(feeds.mobility_report(spark, base_dir)))


def case_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case fact computed from the feed, without storing it."""
    return M.case_fact(M.key_case_rows(feeds.case_summary(spark, base_dir)))
