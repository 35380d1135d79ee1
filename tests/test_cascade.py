"""Extraction and the resolution cascade on worked examples and on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalogmatch import jobs
from catalogmatch.functions.similarity import lcs_length
from catalogmatch.operators import cascade as C
from catalogmatch.operators import extract as E
from catalogmatch.sources.tables import Tables
from scoring import token_set_ratio

def test_protect_npk_changes_only_junk_ratios(spark, small):
    plain = {(r.feature_id, r.raw_product_name): r for r in jobs.match_cascade(spark, small).collect()}
    npk_names = {r.raw_product_name for r in jobs.npk_match(spark, small).collect()}
    for r in jobs.match_cascade_protect_npk(spark, small).collect():
        before = plain[(r.feature_id, r.raw_product_name)]
        if r != before:
            assert before.match_method == "junk" and r.raw_product_name in npk_names


def test_each_step_alone_agrees_with_the_cascade(spark, small):
    decisions = {r.raw_product_name: r for r in jobs.match_cascade(spark, small).collect()}
    steps = {
        "exact_map": jobs.exact_map_match, "catalog_exact": jobs.catalog_exact_match,
        "abbreviation": jobs.abbreviation_match, "npk": jobs.npk_match,
        "two_four_d": jobs.two_four_d_match, "custom_rule": jobs.custom_rule_match, "fuzzy": jobs.fuzzy_match,
    }
    for method, fn in steps.items():
        alone = {r.raw_product_name: r for r in fn(spark, small).collect()}
        for name, d in decisions.items():
            if d.match_method == method:
                assert name in alone, (method, name)
                assert alone[name].normalized_name == d.normalized_name
        if method != "fuzzy":
            continue
        for name, d in decisions.items():
            if d.match_method == "no_match":
                assert name not in alone


def test_fuzzy_join_equals_brute_force(spark, small):
    catalog = [tuple(r) for r in Tables(spark, small).product_catalog.where("product_name is not null").select(
        "ordinal", "product_id", "product_name").collect()]
    got = {r.raw_product_name: (r.product_id, r.score) for r in jobs.fuzzy_match(spark, small).collect()}
    for (name,) in jobs.extract_candidates(spark, small).select("raw_product_name").distinct().collect():
        score, _, product = max((token_set_ratio(name, n, lcs_length), -o, p) for o, p, n in catalog)
        assert got.get(name) == ((product, pytest.approx(score)) if score >= 72 else None), name


RULE_SCHEMA = (
    "id int, pattern string, normalized_name string, product_id string, category string, priority int, "
    "is_active boolean, notes string"
)


def test_worked_examples(spark):
    # Invented products, shorthands and rules; the expected step of each name follows from the order of the steps.
    catalog = spark.createDataFrame(
        [("Q1", "Brimstar Ultra", "herbicide", None, 1), ("Q2", "Liquid 32-0-0", "fertilizer", "32-0-0", 2),
         ("Q3", "Tamarisk IV", "insecticide", None, 3), ("Q4", "Tamarisk IV", "other", None, 4)],
        "product_id string, product_name string, category string, npk_analysis string, ordinal bigint",
    )
    abbreviations = spark.createDataFrame([(1, "BRM", "Brimstar"), (2, "LQ", "Liquid 32-0-0")], "id int, abbreviation string, expansion string")
    aliases = spark.createDataFrame([(1, "star", "Q1", "Brimstar Ultra", "herbicide")],
                                    "id int, raw_text string, product_id string, normalized_name string, category string")
    rules = spark.createDataFrame([(1, r"^mixture \d+$", "Mixture", None, "other", 5, True, "numbered")], RULE_SCHEMA)
    d = C.Dictionaries(catalog, abbreviations, aliases, rules)
    cases = {
        "tbd": ("junk", None), "7": ("junk", None), "32-0-0": ("junk", None), "STAR": ("exact_map", "Q1"),
        "brimstar ULTRA": ("catalog_exact", "Q1"), "tamarisk iv": ("catalog_exact", "Q3"), "lq": ("abbreviation", "Q2"),
        "BRM Ultra": ("abbreviation", "Q1"), "32-0-0 Blend": ("npk", None), "2,4-d ester": ("two_four_d", None),
        "Mixture 12": ("custom_rule", None), "Tamarsik IV": ("fuzzy", "Q3"), "Brimstar": ("fuzzy", "Q1"), "qqqqqq": ("no_match", None),
    }
    names = spark.createDataFrame([(n,) for n in cases], "raw_product_name string")
    got = {r.raw_product_name: r for r in C.resolve_names(names, d).collect()}
    assert {n: (r.match_method, r.product_id) for n, r in got.items()} == cases
    # "Tamarsik" and "Tamarisk" share 7 of 8 letters in order: 2 edits among 22 characters.
    assert got["Tamarsik IV"].confidence == round(1 - 2 / 22, 4)
    assert got["BRM Ultra"].matched_text == "Brimstar ULTRA" and got["32-0-0 Blend"].npk_analysis == "32-0-0"
    kept = {r.raw_product_name: r.match_method for r in C.resolve_names(names, d, protect_npk=True).collect()}
    assert kept["32-0-0"] == "npk"


def test_extraction_of_awkward_payloads(spark):
    # Made-up payloads covering each malformed shape.
    payloads = [
        ("a", '{"product": "  Brimstar  ", "tankMix": [{"name": "Veltrane"}, {"name": " "}, {}, "x", {"name": 5}]}'),
        ("b", '{"product": 5, "tankMix": "x"}'),
        ("c", '[]'),
        ("d", '{"tankMix": null}'),
        ("e", '{"tankMix": [{"name": null}, {"name": "Corvidol"}]}'),
        ("f", '{"product": "A", "product": "B"}'),
        ("g", '{"product": "Brimstar"} trailing'),
        ("h", None),
        ("k", '{"product":"A"} x}'),
        ("l", '{"product":"A"}{"product":"B"}'),
        ("m", '{"product":"A"}}'),
        ("i", '{"Product": "Nope", "tank_mix": [{"name": "Nope"}]}'),
        ("j", '{"product": "Brimstar", "tankMix": [{"name": "Brimstar"}]}'),
    ]
    ts = dt.datetime(2025, 5, 1)
    src = spark.createDataFrame([(i, ts, p) for i, p in payloads], "id string, flow_published_at timestamp, features string")
    got = sorted((r.feature_id, r.raw_product_name) for r in E.extract_candidates(E.incremental_scan(src)).collect())
    assert got == [("a", "Brimstar"), ("a", "Veltrane"), ("e", "Corvidol"), ("f", "B"), ("j", "Brimstar")]
    reasons = {r.feature_id: r.reason for r in E.payload_quarantine(src.withColumn("received_at", F.lit(ts))).collect()}
    # A null name is present but not a string; a null product is allowed.
    assert reasons == {"a": "bad_mix_entry", "b": "bad_product", "c": "not_object", "d": "bad_tank_mix",
                       "e": "bad_mix_entry", "g": "invalid_json", "k": "invalid_json", "l": "invalid_json", "m": "invalid_json", "h": "null_payload"}


def test_a_payload_is_parsed_once_and_a_name_read_once(spark):
    # Made-up payload.
    text = '{"product": " Brimstar ", "tankMix": [{"name": 5}, {"name": " Veltrane"}, {"name": "\\u00a0"}, {"name": "Corvidol"}]}'
    rows = [("a", dt.datetime(2025, 5, 1), text)]
    scanned = E.incremental_scan(spark.createDataFrame(rows, "id string, flow_published_at timestamp, features string"))
    assert [r.raw_product_name for r in E.extract_product(scanned).collect()] == ["Brimstar"]
    mix = E.extract_tank_mix(scanned)
    assert dict(mix.dtypes)["position"] == "int"
    assert [(r.position, r.raw_product_name) for r in mix.collect()] == [(1, "Veltrane"), (3, "Corvidol")]
    names = E.name_occurrences(scanned)
    assert [(r.position, r.raw_product_name) for r in names.collect()] == [(-1, "Brimstar"), (1, "Veltrane"), (3, "Corvidol")]
    for found in (E.extract_product(scanned), mix, names, E.extract_candidates(scanned)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert (plan.count("parseJson"), plan.count("schemaOfVariant")) == (1, 1)


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(tuple(r) for r in jobs.match_cascade(spark, small).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in jobs.match_cascade(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
