"""Which products were applied to which fields, from the current version of every record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.operators import cascade as C
from catalogmatch.operators import extract as E
from catalogmatch.plans.runs import written_once


def current_versions(source: DataFrame) -> DataFrame:
    """Each record's latest row with a publish time and an object as payload.

    Ties go to the row received last, then to the larger payload, so repeated
    rows change nothing. Columns are those of a scan.
    """
    rows = E.with_payload_object(source.where(F.col("flow_published_at").isNotNull()))
    # Tested where it is aggregated: a filter would be moved before the parsing, and parse each payload several times.
    usable = F.when(F.col("_v").isNotNull(), F.struct("flow_published_at", "received_at", "features"))
    latest = rows.groupBy(F.col("id").alias("feature_id")).agg(F.max(usable).alias("v")).where(F.col("v").isNotNull())
    return latest.select("feature_id", "v.flow_published_at", "v.features")


def current_fields(record_fields: DataFrame) -> DataFrame:
    """Each record's field and farm by its latest match; ties go to the larger field, then farm, null being lowest."""
    latest = record_fields.groupBy("feature_id").agg(F.max(F.struct("matched_at", "field_id", "farm_id")).alias("f"))
    return latest.select("feature_id", "f.farm_id", "f.field_id")


def treated_acres(text: Column, payload: Column | None = None) -> Column:
    """The payload's top-level ``acres``, if it is a number; ``payload`` is its parsed object, if a column holds it already."""
    acres = F.variant_get(E.payload_object(text) if payload is None else payload, "$.acres", "variant")
    number = F.schema_of_variant(acres).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT|INT|SMALLINT|TINYINT)")
    return F.when(number, F.try_variant_get(acres, "$", "double"))


def field_application_report(source: DataFrame, record_fields: DataFrame, d: C.Dictionaries) -> DataFrame:
    """Records, first and last application and acres of each product on each field.

    Records without a field, and fields without a farm, form groups of their own.
    """
    versions = E.with_payload_object(current_versions(source))
    applied = versions.withColumn("acres", treated_acres(F.col("features"), F.col("_v"))).drop("_v")
    candidates = written_once(E.extract_candidates(applied, "acres").where(F.col("feature_id").isNotNull()))
    decided = C.match_cascade(candidates, d).where(F.col("normalized_name").isNotNull())
    # Dealt by record alone, which serves both the distinct products and the join with the fields.
    products = decided.select("feature_id", "flow_published_at", "acres", "normalized_name").repartition("feature_id").distinct()
    rows = products.join(current_fields(record_fields), "feature_id", "left")
    return rows.groupBy("farm_id", "field_id", "normalized_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("flow_published_at").alias("first_applied"),
        F.max("flow_published_at").alias("last_applied"), F.sum("acres").alias("acres"),
    )
