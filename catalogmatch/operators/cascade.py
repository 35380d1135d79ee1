"""The first-match-wins resolution cascade.

Each distinct name is resolved once, then joined back to every candidate that
carries it, so repeated names cost one evaluation.  Every step is a nullable
struct column computed from the *original* name; ``coalesce`` over the steps,
in order, picks the first that fires:

1. junk  2. exact_map  3. catalog_exact  4. abbreviation  5. npk
6. two_four_d  7. custom_rule  8. fuzzy  9. no_match

Dictionary lookups are equi-joins on upper-cased keys against indexes with
one row per key, so they never multiply rows; Spark broadcasts them when the
planner's size estimate allows and shuffles otherwise.  Only names that no
native step resolves reach the fuzzy similarity join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.functions import text as T
from catalogmatch.operators import dictionaries as D
from catalogmatch.operators.fuzzy import DEFAULT_THRESHOLD, fuzzy_match
from catalogmatch.session import shared_dir

METHODS = (
    "junk", "exact_map", "catalog_exact", "abbreviation", "npk",
    "two_four_d", "custom_rule", "fuzzy", "no_match",
)

RESULT_FIELDS = (
    "match_method", "matched_text", "normalized_name", "product_id", "category",
    "npk_analysis", "confidence", "notes", "rule_id", "score",
)

_STEP_SCHEMA = (
    "struct<match_method:string,matched_text:string,normalized_name:string,product_id:string,"
    "category:string,npk_analysis:string,confidence:double,notes:string,rule_id:int,score:double>"
)


@dataclass
class Dictionaries:
    """The four dictionary tables a run resolves against, as DataFrames."""

    catalog: DataFrame
    abbreviations: DataFrame
    aliases: DataFrame
    rules: DataFrame


def _step(method: str, *, matched_text: Column | None = None, normalized_name: Column | None = None,
          product_id: Column | None = None, category: Column | None = None,
          npk_analysis: Column | None = None, confidence: Column | float = 1.0,
          notes: Column | str | None = None, rule_id: Column | None = None,
          score: Column | None = None) -> Column:
    def c(v, typ):
        if v is None:
            return F.lit(None).cast(typ)
        if isinstance(v, Column):
            return v.cast(typ)
        return F.lit(v).cast(typ)

    return F.struct(
        F.lit(method).alias("match_method"),
        c(matched_text, "string").alias("matched_text"),
        c(normalized_name, "string").alias("normalized_name"),
        c(product_id, "string").alias("product_id"),
        c(category, "string").alias("category"),
        c(npk_analysis, "string").alias("npk_analysis"),
        c(confidence, "double").alias("confidence"),
        c(notes, "string").alias("notes"),
        c(rule_id, "int").alias("rule_id"),
        c(score, "double").alias("score"),
    )


def _prefixed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns]).withColumnRenamed(f"{prefix}{key}", f"{prefix}key")


def expand_abbreviations(names: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Each distinct name with ``expanded``: its upper-cased tokens, every known abbreviation expanded once.

    Unknown tokens stay upper-cased; expansions keep their stored case.  The
    names are partitioned by their text already, so putting the tokens
    together again needs no shuffle of its own when the index is broadcast.
    """
    index = D.abbreviation_index(abbreviations)
    toks = names.select("raw_product_name").distinct().select(
        "raw_product_name",
        F.posexplode_outer(T.tokens(F.upper(T.strip_ws(F.col("raw_product_name"))))).alias("pos", "tok"),
    )
    joined = toks.join(index, toks.tok == index.lookup_key, "left")
    parts = F.array_sort(F.collect_list(F.struct("pos", F.coalesce("expansion", "tok").alias("t"))))
    return joined.groupBy("raw_product_name").agg(F.array_join(parts["t"], " ").alias("expanded"))


def rule_position(name: Column, rules: list[dict]) -> Column:
    """1-based position of the first rule found in ``name``, as one ordered ``CASE``.

    The chain yields a small integer; the rule's fields are looked up
    afterwards, in a separate projection, so the regexes run once per name.
    """
    position = F.lit(None).cast("int")
    for i, r in enumerate(rules):
        cond = D.rule_found(name, r)
        position = F.when(cond, F.lit(i + 1)) if i == 0 else position.when(cond, F.lit(i + 1))
    return position


def rule_step(position: Column, rules: list[dict]) -> Column:
    """The custom-rule step struct for a rule position from :func:`rule_position`."""
    if not rules:
        return F.lit(None).cast(_STEP_SCHEMA)
    fields = F.array(*[
        F.struct(
            F.lit(r["id"]).cast("int").alias("id"),
            F.lit(r["normalized_name"]).cast("string").alias("normalized_name"),
            F.lit(r["product_id"]).cast("string").alias("product_id"),
            F.lit(r["category"]).cast("string").alias("category"),
            F.lit(r["notes"]).cast("string").alias("notes"),
        )
        for r in rules
    ])
    hit = F.element_at(fields, position)
    return F.when(
        position.isNotNull(),
        _step("custom_rule", normalized_name=hit["normalized_name"], product_id=hit["product_id"],
              category=hit["category"], notes=hit["notes"], rule_id=hit["id"]),
    )


def native_steps(names: DataFrame, d: Dictionaries, protect_npk: bool = False) -> DataFrame:
    """Steps 1-7 for each distinct name, one struct column per step."""
    cat = D.catalog_index(d.catalog)
    alias = D.alias_index(d.aliases)
    name = F.col("raw_product_name")
    s = T.strip_ws(name)

    base = expand_abbreviations(names, d.abbreviations)
    rules = D.collect_rules(d.rules)

    # Per-name intermediates, each evaluated once in its own projection.
    junk = T.is_junk(F.col("_s"))
    if protect_npk:
        junk = junk & ~T.is_npk(F.col("_s"))
    staged = base.withColumn("_s", s).select(
        "raw_product_name",
        F.upper("_s").alias("_key"),
        junk.alias("_junk"),
        T.npk_ratio(F.col("_s")).alias("_npk"),
        F.when(T.has_two_four_d(name), T.two_four_d_rewrite(name)).alias("_tfd"),
        rule_position(name, rules).alias("_rule_pos"),
        "expanded",
    )
    df = staged.join(_prefixed(alias, "a_", "lookup_key"), F.col("_key") == F.col("a_key"), "left")
    df = df.join(_prefixed(cat, "c_", "lookup_key"), F.col("_key") == F.col("c_key"), "left")
    df = df.withColumn("_ekey", F.upper(T.strip_ws(F.col("expanded"))))
    df = df.join(_prefixed(cat, "e_", "lookup_key"), F.col("_ekey") == F.col("e_key"), "left")
    df = df.withColumn("_tkey", F.upper(T.strip_ws(F.col("_tfd"))))
    df = df.join(_prefixed(cat, "t_", "lookup_key"), F.col("_tkey") == F.col("t_key"), "left")
    npk = F.col("_npk")
    rule = rule_step(F.col("_rule_pos"), rules)

    def catalog_hit(prefix: str, method: str, matched: Column | None, notes: Column | None) -> Column:
        return _step(
            method, matched_text=matched, normalized_name=F.col(f"{prefix}product_name"),
            product_id=F.col(f"{prefix}product_id"), category=F.col(f"{prefix}category"),
            npk_analysis=F.col(f"{prefix}npk_analysis"), notes=notes,
        )

    steps = {
        "junk": F.when(F.col("_junk"), _step("junk", notes="Filtered as junk")),
        "exact_map": F.when(
            F.col("a_key").isNotNull(),
            _step("exact_map", normalized_name=F.col("a_normalized_name"), product_id=F.col("a_product_id"),
                  category=F.col("a_category")),
        ),
        "catalog_exact": F.when(F.col("c_key").isNotNull(), catalog_hit("c_", "catalog_exact", None, None)),
        "abbreviation": F.when(
            (F.upper("expanded") != F.col("_key")) & F.col("e_key").isNotNull(),
            catalog_hit(
                "e_", "abbreviation", F.col("expanded"),
                F.concat(F.lit("Expanded '"), name, F.lit("' → '"), F.col("expanded"), F.lit("'")),
            ),
        ),
        "npk": F.when(
            npk.isNotNull(),
            _step("npk", normalized_name=F.concat(F.lit("Fertilizer "), npk), category="fertilizer",
                  npk_analysis=npk, notes=F.concat(F.lit("NPK ratio detected: "), npk)),
        ),
        "two_four_d": F.when(
            F.col("_tfd").isNotNull(),
            F.when(
                F.col("t_key").isNotNull(),
                catalog_hit("t_", "two_four_d", F.col("_tfd"),
                            F.concat(F.lit("2,4-D variant normalised from '"), name, F.lit("'"))),
            ).otherwise(
                _step("two_four_d", normalized_name=F.col("_tfd"),
                      category="herbicide", confidence=0.85,
                      notes=F.concat(F.lit("2,4-D variant; canonical form: '"), F.col("_tfd"), F.lit("'"))),
            ),
        ),
        "custom_rule": rule,
    }
    return df.select("raw_product_name", *[v.alias(k) for k, v in steps.items()])


def _fuzzy_step() -> Column:
    return F.when(
        F.col("f_normalized_name").isNotNull() | F.col("f_score").isNotNull(),
        _step(
            "fuzzy", normalized_name=F.col("f_normalized_name"), product_id=F.col("f_product_id"),
            category=F.col("f_category"), npk_analysis=F.col("f_npk_analysis"),
            confidence=F.col("f_confidence"),
            notes=F.concat(F.lit("Fuzzy score: "), F.col("f_score").cast("string")),
            score=F.col("f_score"),
        ),
    )


def resolve_names(names: DataFrame, d: Dictionaries, threshold: float = DEFAULT_THRESHOLD,
                  protect_npk: bool = False) -> DataFrame:
    """One result row per distinct ``raw_product_name`` of ``names``.

    The name is used as given; extraction has already stripped it.
    """
    steps = native_steps(names, d, protect_npk)
    native_order = ["junk", "exact_map", "catalog_exact", "abbreviation", "npk", "two_four_d", "custom_rule"]
    first_native = F.coalesce(*[F.col(k) for k in native_order])
    # The native results per distinct name feed both the fuzzy join and the
    # final join; checkpointing them to the shared folder evaluates the
    # regexes and lookups once and cuts the lineage the fuzzy join builds on.
    shared_dir(names.sparkSession)
    steps = steps.select("raw_product_name", first_native.alias("native")).checkpoint(eager=True)
    leftovers = steps.where(F.col("native").isNull()).select(
        T.strip_ws(F.col("raw_product_name")).alias("raw_product_name")
    )
    fuzzy = fuzzy_match(leftovers, d.catalog, threshold)
    fuzzy = fuzzy.select(*[F.col(c).alias(f"f_{c}") for c in fuzzy.columns])
    joined = steps.join(
        fuzzy, T.strip_ws(F.col("raw_product_name")) == F.col("f_raw_product_name"), "left"
    )
    no_match = _step("no_match", notes="Queued for human review")
    result = F.coalesce(F.col("native"), F.when(F.col("native").isNull(), _fuzzy_step()), no_match)
    return joined.select("raw_product_name", result.alias("m")).select(
        "raw_product_name",
        *[F.col(f"m.{f}").alias(f) for f in RESULT_FIELDS],
    ).withColumn("matched_text", F.coalesce(F.col("matched_text"), F.col("raw_product_name")))


def attach_results(candidates: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join per-name results back to every candidate carrying the name.

    A sort-merge join on the name; AQE broadcasts the results when they turn
    out small and splits a name that holds a large share of candidates.
    Further columns of the candidates are kept.
    """
    kept = [c for c in candidates.columns if c not in ("feature_id", "flow_published_at", "raw_product_name")]
    out = candidates.join(resolved, "raw_product_name", "left")
    return out.select(
        "feature_id", "flow_published_at", "raw_product_name", "matched_text", "match_method",
        "normalized_name", "product_id", "category", "npk_analysis", "confidence", "notes",
        (~F.col("match_method").isin("junk", "no_match")).alias("is_resolved"),
        "rule_id", "score", *kept,
    )


CASCADE_COLUMNS = [
    "feature_id", "flow_published_at", "raw_product_name", "matched_text", "match_method",
    "normalized_name", "product_id", "category", "npk_analysis", "confidence", "notes", "is_resolved",
]


def match_cascade(candidates: DataFrame, d: Dictionaries, threshold: float = DEFAULT_THRESHOLD,
                  protect_npk: bool = False) -> DataFrame:
    """Resolve every candidate; one result row per candidate.

    The output also carries ``rule_id`` and ``score`` for reports; select
    :data:`CASCADE_COLUMNS` for the plain decision columns.
    """
    resolved = resolve_names(candidates.select("raw_product_name").distinct(), d, threshold, protect_npk)
    return attach_results(candidates, resolved)
