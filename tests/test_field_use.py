"""The field report over records made up here, and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalogmatch import jobs
from catalogmatch.plans import field_use


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 6, day)


def test_current_versions_fields_and_acres(spark):
    rows = [
        ("a", at(1), at(1), '{"acres": 5}'), ("a", at(2), at(2), '{"acres": 7.5}'), ("a", at(2), at(3), '{"acres": 8}'), ("a", at(3), at(3), "[]"),
        ("a", None, at(9), '{"acres": 9}'), ("b", at(1), at(1), '{"acres": "6"}'), ("b", at(1), at(1), '{"Acres": 6}'), ("c", at(1), at(1), None),
    ]
    source = spark.createDataFrame(rows, "id string, flow_published_at timestamp, received_at timestamp, features string")
    got = {r.feature_id: (r.flow_published_at, r.acres) for r in field_use.current_versions(source).withColumn("acres", field_use.treated_acres(F.col("features"))).collect()}
    assert got == {"a": (at(2), 8.0), "b": (at(1), None)}
    fields = [("a", 1, 10, at(1)), ("a", 2, None, at(2)), ("a", None, 12, at(2)), ("b", None, None, at(1))]
    table = spark.createDataFrame(fields, "feature_id string, field_id long, farm_id long, matched_at timestamp")
    assert {tuple(r) for r in field_use.current_fields(table).collect()} == {("a", None, 2), ("b", None, None)}


def test_repeated_rows_change_nothing(spark, small):
    t = jobs._tables(spark, small)
    once = field_use.field_application_report(t.spray_features, t.record_fields, jobs._dicts(t)).collect()
    twice = field_use.field_application_report(t.spray_features.union(t.spray_features), t.record_fields.union(t.record_fields), jobs._dicts(t)).collect()
    key = lambda r: (r.farm_id or -1, r.field_id or -1, r.normalized_name)
    assert len(once) == len(twice) > 0
    for a, b in zip(sorted(once, key=key), sorted(twice, key=key), strict=True):
        assert a[:6] == b[:6] and (a.acres is None) == (b.acres is None) and a.acres == pytest.approx(b.acres)


def test_report_reads_payloads_once_and_counts_each_record_once(spark, small):
    """Records made up for the test: repeated ones, names of one product, a record without an id, one without a field, and odd payloads."""
    t = jobs._tables(spark, small)
    name, other = (r.product_name for r in t.product_catalog.where("product_name IS NOT NULL AND product_name = trim(product_name)").orderBy("ordinal").limit(2).collect())
    payload = f'{{"product": "{name}", "tankMix": [{{"name": "{name.upper()}"}}, {{"name": "{other}"}}, {{"name": null}}], "acres": 5.5}}'
    rows = [
        ("a", at(1), at(1), payload), ("a", at(1), at(1), payload), ("a", at(1), at(1), None), ("b", at(3), at(3), payload.replace("5.5", '"6"')),
        ("b", at(2), at(9), f'{{"product": "{name}", "acres": 100}}'), (None, at(4), at(4), payload), ("c", at(5), at(5), f'{{"product": "{name}", "acres": 2}}'), ("d", at(6), at(6), "{}"),
    ]
    source = spark.createDataFrame(rows, "id string, flow_published_at timestamp, received_at timestamp, features string")
    fields = spark.createDataFrame([("a", 1, 10, at(1)), ("b", 1, 10, at(1)), (None, 2, 20, at(1))], "feature_id string, field_id long, farm_id long, matched_at timestamp")
    report = field_use.field_application_report(source, fields, jobs._dicts(t))
    assert {tuple(r) for r in report.collect()} == {
        (10, 1, name, 2, at(1), at(3), 5.5), (10, 1, other, 2, at(1), at(3), 5.5), (None, None, name, 1, at(5), at(5), 2.0),
    }
    parsed = [df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") for df in (field_use.current_versions(source), report)]
    assert parsed == [1, 0]
