"""Jobs over raw behaviour CSV lines (``behavior_lines``): ingest, quarantine, and the
hot-items ranking end to end from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.behavior import hot_items
from eventlens.sources.behavior_lines import parse_lines, rejected_lines, repaired_behaviors, valid_behaviors
from eventlens.sources.tables import read_table


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, base_dir, "behavior_lines"))


def ingest_behaviors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour rows of every valid distinct line."""
    return valid_behaviors(_parsed(spark, base_dir))


def behavior_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines with the reason they failed."""
    return rejected_lines(_parsed(spark, base_dir))


def repair_behaviors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the quarantined lines that can be repaired."""
    return repaired_behaviors(_parsed(spark, base_dir))


def hot_items_from_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot items (top 5 per 1 h window sliding by 5 min) from the raw lines' valid rows."""
    return hot_items(valid_behaviors(_parsed(spark, base_dir)))
