"""Reports against SQL that states them, run by DuckDB over the same tables.

The SQL strings live beside the code they describe; each test registers the
tables as DuckDB views, runs both sides and compares the rows as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from catalogmatch import jobs
from catalogmatch.operators import dictionaries as D
from catalogmatch.plans import review as V
from catalogmatch.plans import run_history as H
from catalogmatch.plans import source_quality as Q
from catalogmatch.sources.tables import COLUMNS

CASES = [
    ("catalog_index", D.CATALOG_INDEX_SQL),
    ("abbreviation_index", D.ABBREVIATION_INDEX_SQL),
    ("alias_index", D.ALIAS_INDEX_SQL),
    ("current_watermark", H.CURRENT_WATERMARK_SQL),
    ("recent_runs", H.RECENT_RUNS_SQL),
    ("failed_runs_report", H.FAILED_RUNS_REPORT_SQL),
    ("run_duration_stats", H.RUN_DURATION_STATS_SQL),
    ("review_queue_collapsed", V.REVIEW_QUEUE_COLLAPSED_SQL),
    ("review_throughput_daily", V.REVIEW_THROUGHPUT_DAILY_SQL),
    ("republished_records", Q.REPUBLISHED_RECORDS_SQL),
    ("watermark_rewinds", H.WATERMARK_REWINDS_SQL),
    ("review_backlog_age", V.REVIEW_BACKLOG_AGE_SQL),
    ("dictionary_key_conflicts", D.DICTIONARY_KEY_CONFLICTS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


# Upper-casing differs between DuckDB and Spark for a few letters (such as
# ß), so the key-based indexes are compared only where the tables stay ASCII.
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    want = _duck(path, sql)
    if name.endswith("_index") or name == "dictionary_key_conflicts":
        ascii_only = lambda rows: Counter(r for r in rows if all(not isinstance(v, str) or v.isascii() for v in r))
        assert ascii_only(got) == ascii_only(want)
    else:
        assert Counter(got) == Counter(want)


def test_daily_profile_parses_each_payload_once(spark):
    """Records made up for the test: repeated ones, and payloads that are missing, cut off or of another shape."""
    day, next_day = dt.datetime(2025, 6, 1, 23, 30), dt.datetime(2025, 6, 2)
    rows = [
        ("a", day, '{"product": "Plonark"}'), ("a", day, '{"product": "Plonark"}'), ("b", day, None), ("b", day, '{"product": "Plon'), ("c", day, "[1]"), ("c", day, ""),
        ("d", next_day, '{"product": 5}'), ("d", next_day, ' {"tankMix": [{"name": 5}]} '), ("e", next_day, "{} {}"), ("f", None, None), ("f", None, "5"), ("g", None, "{}"),
    ]
    source = spark.createDataFrame(rows, "id string, flow_published_at timestamp, features string")
    candidates = spark.createDataFrame([("a", day, "Plonark"), ("x", None, "Plonark")], "feature_id string, flow_published_at timestamp, raw_product_name string")
    profile = Q.source_daily_profile(source, candidates.where("flow_published_at IS NOT NULL"))
    assert {tuple(r) for r in profile.collect()} == {(day.date(), 6, 3, 1, 3, 1), (next_day.date(), 3, 2, 0, 1, 0), (None, 3, 2, 1, 1, 0)}
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
