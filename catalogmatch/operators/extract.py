"""Incremental scan of the source records and extraction of product names.

A source record carries a JSON payload with an optional ``product`` string and
an optional ``tankMix`` array of ``{"name": ...}`` objects.  Payloads are dirty:
invalid or truncated JSON, non-object roots, wrong value types, blank names,
duplicate keys.  Each bad part is skipped on its own, so one malformed entry
never hides its valid siblings or aborts a run.

The payload is parsed once into a ``VARIANT`` and every value is type-checked
before it is read, so a number under ``product`` is not silently turned into
the string ``"5"`` the way ``from_json`` would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.functions.text import strip_ws

DEFAULT_WATERMARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

# Whitespace that JSON allows around a value.
JSON_WS = " \t\n\r"

END_MARK = "#end"


def incremental_scan(source: DataFrame, watermark: dt.datetime | None = None) -> DataFrame:
    """Rows published strictly after ``watermark`` that carry a payload.

    A null publish time never qualifies.  Repeated rows are kept; the filter is
    a plain comparison with a literal so it reaches the Parquet scan.
    """
    mark = watermark or DEFAULT_WATERMARK
    return source.where(
        (F.col("flow_published_at") > F.lit(mark)) & F.col("features").isNotNull()
    ).select(
        F.col("id").alias("feature_id"),
        "flow_published_at",
        "features",
    )


def _edge_chars(text: Column) -> tuple[Column, Column]:
    first = F.left(F.ltrim(text, F.lit(JSON_WS)), F.lit(1))
    last = F.right(F.rtrim(text, F.lit(JSON_WS)), F.lit(1))
    return first, last


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))


def _only_value(parsed: Column) -> Column:
    """What stands before the end marker, or null when that is not one whole value."""
    whole = (F.try_variant_get(parsed, "$[1]", "string") == END_MARK) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def parse_payload(text: Column) -> Column:
    """The payload as a VARIANT, or null when it is not valid JSON.

    Spark's parser accepts text after a complete value.  The payload is
    therefore parsed as the first element of an array that ends with a marker:
    only if it is one whole value does the marker come second and last.
    """
    return _only_value(F.try_parse_json(_marked(text)))


def payload_object(text: Column) -> Column:
    """The parsed payload when its root is a JSON object, else null."""
    first, _ = _edge_chars(text)
    return F.when(first == "{", parse_payload(text))


def with_payload_object(rows: DataFrame) -> DataFrame:
    """The rows with their payload object as ``_v``, null where there is none.

    The parsed text is a column of its own, so that it is parsed once however often it is read.
    """
    text = F.col("features")
    first, _ = _edge_chars(text)
    parsed = rows.withColumn("_parsed", F.try_parse_json(F.when(first == "{", _marked(text))))
    return parsed.withColumn("_v", _only_value(F.col("_parsed"))).drop("_parsed")


def _payloads(scanned: DataFrame, *kept: str) -> DataFrame:
    return with_payload_object(scanned).select("feature_id", "flow_published_at", *kept, "_v")


def _product(payload: Column) -> Column:
    return F.variant_get(payload, "$.product", "variant")


def _tank_mix(payload: Column) -> Column:
    return F.try_variant_get(payload, "$.tankMix", "array<variant>")


def _entry_name(entry: Column) -> Column:
    return F.variant_get(entry, "$.name", "variant")


def _usable_names(rows: DataFrame, *kept: str | Column) -> DataFrame:
    """The rows whose ``_name`` is a JSON string with more than whitespace, with that string stripped.

    An array of one name or none is exploded. A filter would be moved before
    the projection, and every name would be read and stripped twice.
    """
    name = F.col("_name")
    text = F.when(F.schema_of_variant(name) == "STRING", strip_ws(F.variant_get(name, "$", "string")))
    usable = F.array_remove(F.array(F.coalesce(text, F.lit(""))), "")
    return rows.select("feature_id", "flow_published_at", *kept, F.explode(usable).alias("raw_product_name"))


def extract_product(scanned: DataFrame) -> DataFrame:
    """One row per scanned record whose payload holds a usable product string."""
    return _usable_names(_payloads(scanned).select("feature_id", "flow_published_at", _product(F.col("_v")).alias("_name")))


def extract_tank_mix(scanned: DataFrame) -> DataFrame:
    """One row per usable tank-mix entry name, with its 0-based array position."""
    entries = _payloads(scanned).select("feature_id", "flow_published_at", F.posexplode(_tank_mix(F.col("_v"))).alias("position", "_entry"))
    return _usable_names(entries.withColumn("_name", _entry_name(F.col("_entry"))), "position")


def name_occurrences(scanned: DataFrame, *kept: str) -> DataFrame:
    """Every product and tank-mix name of the scanned rows, repeats included.

    The payload is parsed once per row; the product comes first (position -1)
    and the mix entries follow in array order.  Columns named in ``kept`` stay.
    """
    payload = F.col("_v")
    mix = F.coalesce(_tank_mix(payload), F.array().cast("array<variant>"))
    values = _payloads(scanned, *kept).select(
        "feature_id", "flow_published_at", *kept, F.posexplode(F.concat(F.array(_product(payload)), mix)).alias("slot", "_value")
    )
    name = F.when(F.col("slot") == 0, F.col("_value")).otherwise(_entry_name(F.col("_value")))
    return _usable_names(values.withColumn("_name", name), *kept, (F.col("slot") - 1).alias("position"))


def dedup_candidates(occurrences: DataFrame) -> DataFrame:
    """One row per (record, exact name) with first and last time and a count.

    A grouped aggregate rather than ``dropDuplicates`` so the earliest time is
    kept deterministically; partial aggregation collapses repeats map-side.
    """
    return occurrences.groupBy("feature_id", "raw_product_name").agg(
        F.min("flow_published_at").alias("first_published_at"),
        F.max("flow_published_at").alias("last_published_at"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def extract_candidates(scanned: DataFrame, *kept: str) -> DataFrame:
    """Distinct (record id, name) candidates with the earliest publish time.

    They also have the columns named in ``kept``, each with its largest value.
    """
    return (
        name_occurrences(scanned, *kept)
        .groupBy("feature_id", "raw_product_name")
        .agg(F.min("flow_published_at").alias("flow_published_at"), *[F.max(c).alias(c) for c in kept])
        .select("feature_id", "flow_published_at", "raw_product_name", *kept)
    )


def high_water_mark(candidates: DataFrame) -> DataFrame:
    """One row holding the largest candidate publish time, null when there are none."""
    return candidates.agg(F.max("flow_published_at").alias("high_water_mark"))


# Reasons a payload is set aside, in the order they are tested.
QUARANTINE_REASONS = (
    "null_payload", "invalid_json", "not_object", "bad_product", "bad_tank_mix", "bad_mix_entry",
)


def payload_problem(text: Column, parsed: Column | None = None) -> Column:
    """First problem of a payload, or null when it is usable.

    A payload without any names is not a problem.  ``product`` may be a string
    or null; ``tankMix`` must be an array; each object entry's ``name``, when
    present, must be a string.  ``parsed`` is the result of
    :func:`parse_payload`, if a column holds it already.
    """
    parsed = parse_payload(text) if parsed is None else parsed
    first, _ = _edge_chars(text)
    product = F.variant_get(parsed, "$.product", "variant")
    product_type = F.schema_of_variant(product)
    mix = F.variant_get(parsed, "$.tankMix", "variant")
    mix_array = F.try_variant_get(parsed, "$.tankMix", "array<variant>")

    def bad_entry(e: Column) -> Column:
        is_object = F.startswith(F.schema_of_variant(e), F.lit("OBJECT"))
        name = F.variant_get(e, "$.name", "variant")
        return is_object & name.isNotNull() & (F.schema_of_variant(name) != "STRING")

    return (
        F.when(text.isNull(), F.lit("null_payload"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(first != "{", F.lit("not_object"))
        .when(product.isNotNull() & ~product_type.isin("STRING", "VOID"), F.lit("bad_product"))
        .when(mix.isNotNull() & mix_array.isNull(), F.lit("bad_tank_mix"))
        .when(F.exists(mix_array, bad_entry), F.lit("bad_mix_entry"))
    )


def with_payload_problem(source: DataFrame) -> DataFrame:
    """The source rows with the first problem of their payload as ``reason``.

    The parsed text and its value are columns of their own, so that each
    payload is parsed once however often the checks read it.
    """
    text = F.col("features")
    parsed = source.withColumn("_parsed", F.try_parse_json(_marked(text))).withColumn("_v", _only_value(F.col("_parsed")))
    return parsed.withColumn("reason", payload_problem(text, F.col("_v"))).drop("_parsed", "_v")


def payload_quarantine(source: DataFrame) -> DataFrame:
    """Source rows whose payload is missing, unparsable or of the wrong shape."""
    return (
        source.select(
            F.col("id").alias("feature_id"), "flow_published_at", "received_at",
            payload_problem(F.col("features")).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
