"""Read the job's input tables from a folder of Parquet files.

Every reader projects an explicit column list so that Parquet scans read only
what the jobs use, and so that a table with extra columns still loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE = "spray_features"
CATALOG = "product_catalog"
ABBREVIATIONS = "abbreviation_dictionary"
ALIASES = "exact_mapping"
RULES = "custom_rules"
WATERMARKS = "pipeline_watermark"
RUN_LOG = "run_log"
REVIEW_QUEUE = "review_queue"
REVIEW_DECISIONS = "review_decisions"
REVIEW_VOTES = "review_votes"
RECORD_FIELDS = "record_fields"

COLUMNS = {
    SOURCE: ["id", "grower_id", "flow_published_at", "received_at", "features"],
    CATALOG: ["product_id", "product_name", "category", "npk_analysis", "ordinal"],
    ABBREVIATIONS: ["id", "abbreviation", "expansion", "notes", "created_at"],
    ALIASES: ["id", "raw_text", "product_id", "normalized_name", "category", "notes", "created_at"],
    RULES: ["id", "pattern", "normalized_name", "product_id", "category", "priority", "is_active", "notes", "created_at"],
    WATERMARKS: ["pipeline_name", "watermark_ts", "updated_at"],
    RUN_LOG: [
        "run_id", "watermark_start", "watermark_end", "total_candidates", "resolved",
        "queued_for_review", "duration_seconds", "status", "error_message", "logged_at",
    ],
    REVIEW_QUEUE: [
        "feature_id", "flow_published_at", "raw_product_name", "run_id", "queued_at",
        "resolved", "resolved_at", "resolved_by", "resolution_note",
    ],
    REVIEW_DECISIONS: ["feature_id", "raw_product_name", "action", "normalized_name", "category", "reviewed_at"],
    RECORD_FIELDS: ["feature_id", "field_id", "farm_id", "matched_at"],
    REVIEW_VOTES: ["feature_id", "raw_product_name", "reviewer_id", "action", "normalized_name", "reviewed_at"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path the file stream source accepts for a table, whether it is one file or a folder.

    The stream source lists a folder or a glob, not a single file, so the
    table's path is given as a one-alternative glob, which matches it either way.
    """
    return f"{folder.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, projected to the columns the jobs use."""
    return spark.read.parquet(table_path(folder, name)).select(*COLUMNS[name])


class Tables:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
