"""Lookup indexes over the catalog and the three dictionaries, and their audits.

Each index has one row per lookup key, so joining to it can never multiply a
candidate.  Ties are settled by a stable column (lowest catalog ordinal,
highest dictionary id) instead of scan order, using ``min_by``/``max_by`` so
Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

import logging
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from catalogmatch.functions.text import WHITESPACE_CHARS, collapse_ws, rule_regex

# SQL over the raw tables stating each index, used to test the DataFrame code.
CATALOG_INDEX_SQL = """
SELECT lookup_key, product_id, product_name, category, npk_analysis, ordinal
FROM (
  SELECT upper(product_name) AS lookup_key, *,
         row_number() OVER (PARTITION BY upper(product_name) ORDER BY ordinal) AS pick
  FROM product_catalog
  WHERE product_name IS NOT NULL
)
WHERE pick = 1
"""

ABBREVIATION_INDEX_SQL = """
SELECT lookup_key, expansion, id
FROM (
  SELECT upper(abbreviation) AS lookup_key, *,
         row_number() OVER (PARTITION BY upper(abbreviation) ORDER BY id DESC) AS pick
  FROM abbreviation_dictionary
)
WHERE pick = 1
"""

ALIAS_INDEX_SQL = """
SELECT lookup_key, normalized_name, product_id, category, id
FROM (
  SELECT upper(raw_text) AS lookup_key, *,
         row_number() OVER (PARTITION BY upper(raw_text) ORDER BY id DESC) AS pick
  FROM exact_mapping
)
WHERE pick = 1
"""

DICTIONARY_KEY_CONFLICTS_SQL = """
SELECT 'abbreviation' AS dictionary, upper(abbreviation) AS lookup_key, count(DISTINCT expansion) AS targets,
       count(*) AS rows, arg_max(expansion, id) AS winning_target
FROM abbreviation_dictionary GROUP BY 2 HAVING count(DISTINCT expansion) >= 2
UNION ALL
SELECT 'alias', upper(raw_text), count(DISTINCT normalized_name), count(*), arg_max(normalized_name, id)
FROM exact_mapping GROUP BY 2 HAVING count(DISTINCT normalized_name) >= 2
"""

log = logging.getLogger(__name__)


def catalog_index(catalog: DataFrame) -> DataFrame:
    """One row per upper-cased product name (as stored), lowest ordinal winning."""
    row = F.struct("product_id", "product_name", "category", "npk_analysis", "ordinal")
    return (
        catalog.where(F.col("product_name").isNotNull())
        .groupBy(F.upper("product_name").alias("lookup_key"))
        .agg(F.min_by(row, F.col("ordinal")).alias("r"))
        .select("lookup_key", "r.*")
    )


def abbreviation_index(abbreviations: DataFrame) -> DataFrame:
    """One row per upper-cased, untrimmed abbreviation, highest id winning."""
    return (
        abbreviations.groupBy(F.upper("abbreviation").alias("lookup_key"))
        .agg(F.max_by(F.struct("expansion", "id"), F.col("id")).alias("r"))
        .select("lookup_key", "r.expansion", "r.id")
    )


def alias_index(aliases: DataFrame) -> DataFrame:
    """One row per upper-cased, untrimmed alias text, highest id winning."""
    row = F.struct("normalized_name", "product_id", "category", "id")
    return (
        aliases.groupBy(F.upper("raw_text").alias("lookup_key"))
        .agg(F.max_by(row, F.col("id")).alias("r"))
        .select("lookup_key", "r.*")
    )


def python_pattern_is_valid(pattern: str | None) -> bool:
    """Whether a rule compiles in its own (Python) dialect, case-insensitively."""
    if pattern is None:
        return False
    try:
        re.compile(pattern, re.IGNORECASE)
    except (re.error, OverflowError, RecursionError):
        return False
    return True


@F.pandas_udf(BooleanType())
def _valid_pattern(patterns: pd.Series) -> pd.Series:
    return patterns.map(python_pattern_is_valid).astype(bool)


def rules_with_validity(rules: DataFrame) -> DataFrame:
    return rules.withColumn("is_valid", _valid_pattern(F.col("pattern")))


def active_rules(rules: DataFrame) -> DataFrame:
    """Active rules whose pattern compiles, ranked by priority then id.

    The rule table is a small dictionary, so the global rank is computed in a
    single ordered window.
    """
    order = Window.orderBy("priority", "id")
    return (
        rules_with_validity(rules)
        .where(F.col("is_active") & F.col("is_valid"))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "id", "pattern", "normalized_name", "product_id", "category", "priority", "notes")
    )


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Rules that are skipped because their pattern does not compile, active or not."""
    return (
        rules_with_validity(rules)
        .where(~F.col("is_valid"))
        .select("id", "pattern", "is_active", "priority")
    )


def collect_rules(rules: DataFrame) -> list[dict]:
    """Active, valid rules in evaluation order as plain dicts, each with its Java pattern.

    Rules are written by hand, so their table is small.  A pattern that Java's
    compiler rejects even in translation has ``java_pattern`` None and is
    searched in its own dialect by :func:`rule_found`.
    """
    rows = (
        rules.where(F.col("is_active"))
        .select("id", "pattern", "normalized_name", "product_id", "category", "priority", "notes")
        .collect()
    )
    for r in rows:
        if not python_pattern_is_valid(r.pattern):
            log.warning("rule %s is skipped: its pattern does not compile: %s", r.id, r.pattern)
    valid = sorted((r.asDict() for r in rows if python_pattern_is_valid(r.pattern)),
                   key=lambda d: (d["priority"], d["id"]))
    if not valid:
        return []
    javas = [rule_regex(d["pattern"]) for d in valid]
    check = rules.sparkSession.createDataFrame([(i, p) for i, p in enumerate(javas)], "i int, p string").select(
        "i", F.expr("try_reflect('java.util.regex.Pattern', 'matches', p, '')").isNotNull().alias("ok")
    )
    ok = {r.i for r in check.collect() if r.ok}
    return [dict(d, java_pattern=javas[i] if i in ok else None, rank=i + 1) for i, d in enumerate(valid)]


def rule_found(name: Column, rule: dict) -> Column:
    """Whether a rule of :func:`collect_rules` is found in ``name``."""
    if rule["java_pattern"] is not None:
        return name.rlike(rule["java_pattern"])
    search = re.compile(rule["pattern"], re.IGNORECASE).search

    @F.pandas_udf(BooleanType())
    def found(names: pd.Series) -> pd.Series:
        return names.map(lambda n: n is not None and search(n) is not None).astype(bool)

    return found(name)


def catalog_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose name collides once upper-cased, or has stray whitespace."""
    named = catalog.where(F.col("product_name").isNotNull())
    key = F.upper("product_name")
    w = Window.partitionBy(key)
    with_group = named.select(
        "product_id", "product_name",
        F.count(F.lit(1)).over(w).alias("group_rows"),
        F.min_by("product_id", "ordinal").over(w).alias("winner_product_id"),
    )
    dup = with_group.where(F.col("group_rows") > 1).select(
        "product_id", "product_name", F.lit("case_duplicate").alias("problem"), "winner_product_id"
    )
    spaced = with_group.where(F.col("product_name") != collapse_ws(F.col("product_name"))).select(
        "product_id", "product_name", F.lit("whitespace").alias("problem"), "winner_product_id"
    )
    return dup.unionByName(spaced)


def dictionary_key_conflicts(abbreviations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Dictionary keys that map to two or more distinct targets once upper-cased."""

    def conflicts(df: DataFrame, name: str, key: str, target: str) -> DataFrame:
        return (
            df.groupBy(F.upper(key).alias("lookup_key"))
            .agg(
                F.count_distinct(target).alias("targets"),
                F.count(F.lit(1)).alias("rows"),
                F.max_by(target, "id").alias("winning_target"),
            )
            .where(F.col("targets") >= 2)
            .select(F.lit(name).alias("dictionary"), "lookup_key", "targets", "rows", "winning_target")
        )

    return conflicts(abbreviations, "abbreviation", "abbreviation", "expansion").unionByName(
        conflicts(aliases, "alias", "raw_text", "normalized_name")
    )


def alias_orphans(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Winning aliases whose product id or target name is missing from the catalog."""
    winners = alias_index(aliases)
    ids = catalog.select(F.col("product_id").alias("cat_id")).distinct()
    names = catalog.where(F.col("product_name").isNotNull()).select(
        F.upper("product_name").alias("name_key")
    ).distinct()
    unknown_id = (
        winners.where(F.col("product_id").isNotNull())
        .join(ids, winners.product_id == ids.cat_id, "left_anti")
        .select("id", "lookup_key", "product_id", "normalized_name", F.lit("unknown_product_id").alias("problem"))
    )
    unknown_name = (
        winners.join(names, F.upper(winners.normalized_name) == names.name_key, "left_anti")
        .select("id", "lookup_key", "product_id", "normalized_name", F.lit("unknown_name").alias("problem"))
    )
    return unknown_id.unionByName(unknown_name)


def abbreviation_unreachable_keys(abbreviations: DataFrame) -> DataFrame:
    """Abbreviation rows that can never apply: keys with whitespace, or shadowed keys."""
    w = Window.partitionBy(F.upper("abbreviation"))
    has_ws = F.col("abbreviation").rlike("[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE_CHARS) + "]")
    return (
        abbreviations.select(
            "id", "abbreviation", "expansion",
            F.when(has_ws, F.lit("whitespace"))
            .when(F.col("id") < F.max("id").over(w), F.lit("shadowed"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def dictionary_merge(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` to append so that ``existing`` gains only new keys.

    ``key`` names a column expression present in both; among incoming rows that
    share a key the highest id is kept.  Appending the result and merging the
    same batch again yields nothing, which makes seeding idempotent.
    """
    fresh = (
        incoming.groupBy(F.col(key).alias("_k"))
        .agg(F.max_by(F.struct(*incoming.columns), F.col("id")).alias("r"))
    )
    have = existing.select(F.col(key).alias("_k")).distinct()
    return fresh.join(have, "_k", "left_anti").select("r.*")
