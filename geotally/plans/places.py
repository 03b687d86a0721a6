"""Jobs over places that all three feeds share, each a function of (spark, feeds folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import places as P
from geotally.session import namespace_for
from geotally.sources import feeds
from geotally.sources.sinks import create_namespace, write_table


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ...]:
    return (feeds.mobility_report(spark, base_dir), feeds.case_summary(spark, base_dir),
            feeds.county_summary(spark, base_dir), feeds.state_codes(spark, base_dir))


def unified_place_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place of the three feeds once, however they spell it, and which feeds have it."""
    return P.unified_place_dim(*_feeds(spark, base_dir))


def place_day_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the panel of all three feeds by shared place and day, and return it."""
    namespace = namespace_for(base_dir)
    create_namespace(spark, namespace)
    return write_table(P.place_day_panel(*_feeds(spark, base_dir)), namespace, "place_day_panel")
