"""The human review loop: the open queue, reviewers' decisions and their effect.

Reviewers export decisions as JSON files; the queue is never updated in
place.  Its current state is derived by joining the queue to the winning
decision per (record, name), so both tables stay append-only and a replayed
export changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogmatch.functions.ordering import global_positions
from catalogmatch.functions.text import strip_ws
from catalogmatch.operators.dictionaries import alias_index

DECISION_SCHEMA = (
    "feature_id string, raw_product_name string, action string, normalized_name string, "
    "category string, reviewed_at timestamp"
)

OPEN_ITEM_SCHEMA = (
    "position bigint, feature_id string, raw_product_name string, flow_published_at timestamp, "
    "queued_at timestamp, run_id string"
)

ACTION_PREFERENCE = {"accept": 3, "junk": 2, "skip": 1}

DEFAULT_AS_OF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

KEY = ["feature_id", "raw_product_name"]

# SQL over the raw tables stating what each report returns, used to test the
# DataFrame code.
REVIEW_QUEUE_COLLAPSED_SQL = """
SELECT feature_id, raw_product_name, count(*) AS times_queued, count(DISTINCT run_id) AS runs,
       min(queued_at) AS first_queued_at, max(queued_at) AS last_queued_at
FROM review_queue
WHERE NOT resolved
GROUP BY feature_id, raw_product_name
"""

REVIEW_BACKLOG_AGE_SQL = """
WITH items AS (
  SELECT feature_id, raw_product_name, min(queued_at) AS first_queued_at
  FROM review_queue WHERE NOT resolved GROUP BY feature_id, raw_product_name
), aged AS (
  SELECT *, trunc((epoch_us(TIMESTAMPTZ '2025-11-01 00:00:00+00') - epoch_us(first_queued_at)) / 86400000000.0)::BIGINT AS age
  FROM items
)
SELECT CASE WHEN age >= 90 THEN '90+' WHEN age >= 30 THEN '30-89' WHEN age >= 7 THEN '7-29' ELSE '0-6' END AS bucket,
       count(*) AS items, min(first_queued_at) AS oldest_first_queued_at
FROM aged
GROUP BY 1
"""

REVIEW_THROUGHPUT_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM review_decisions),
     q AS (SELECT DISTINCT feature_id, raw_product_name FROM review_queue)
SELECT CAST(d.reviewed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS decisions,
       count(*) FILTER (WHERE action = 'accept') AS accepts,
       count(*) FILTER (WHERE action = 'junk') AS junks,
       count(*) FILTER (WHERE action = 'skip') AS skips,
       count(*) FILTER (WHERE action = 'accept' AND coalesce(trim(normalized_name), '') = '') AS nameless_accepts,
       count(*) FILTER (WHERE q.feature_id IS NULL) AS orphans
FROM d LEFT JOIN q USING (feature_id, raw_product_name)
GROUP BY 1
"""


def read_decisions(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Decision files exported by the review page, read with a fixed schema.

    ``multi_line`` says that each file is one array; else each line is a decision.
    """
    return spark.read.schema(DECISION_SCHEMA).option("multiLine", multi_line).json(path)


def _preference() -> F.Column:
    pref = F.lit(0)
    for action, rank in ACTION_PREFERENCE.items():
        pref = F.when(F.col("action") == action, F.lit(rank)).otherwise(pref)
    return pref


def winning_decisions(decisions: DataFrame) -> DataFrame:
    """The decision that counts per (record, name): latest review, then accept, junk, skip, then larger name and category."""
    order = F.struct(F.col("reviewed_at"), _preference().alias("_p"), F.col("normalized_name"), F.col("category"))
    row = F.struct("action", "normalized_name", "category", "reviewed_at")
    return decisions.groupBy(*KEY).agg(F.max_by(row, order).alias("d")).select(*KEY, "d.*")


def _closing(d: DataFrame) -> DataFrame:
    accepted = (F.col("action") == "accept") & (F.coalesce(strip_ws(F.col("normalized_name")), F.lit("")) != "")
    return d.where(accepted | (F.col("action") == "junk"))


def apply_review_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """The queue's state after the decisions: accept with a name, or junk, closes open rows."""
    closing = _closing(winning_decisions(decisions)).select(
        *KEY,
        F.col("action").alias("_action"),
        F.col("reviewed_at").alias("_reviewed_at"),
        F.when(F.col("action") == "accept", strip_ws(F.col("normalized_name"))).alias("_name"),
        F.when(F.col("action") == "accept", F.nullif(F.col("category"), F.lit(""))).alias("_category"),
    )
    joined = queue.join(closing, KEY, "left")
    closes = ~F.col("resolved") & F.col("_action").isNotNull()
    return joined.select(
        *KEY, "run_id",
        (F.col("resolved") | closes).alias("resolved"),
        F.when(closes, F.col("_reviewed_at")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(closes, F.col("_action")).alias("action"),
        F.when(closes, F.col("_name")).alias("accepted_name"),
        F.when(closes, F.col("_category")).alias("accepted_category"),
    )


def unmatched_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decisions about items that no queue row holds."""
    return decisions.join(queue.select(*KEY).distinct(), KEY, "left_anti")


def decision_outcomes(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """What became of each distinct decision, and how many open queue rows it closes.

    ``orphan``: no queue row has the item; ``superseded``: another decision on
    the item counts; ``no_effect``: a skip or a nameless accept;
    ``already_closed``: none of the item's rows is open; else ``closed``.
    """
    order = F.struct("reviewed_at", _preference().alias("p"), "normalized_name", "category")
    unique = decisions.groupBy(*KEY, "action", "normalized_name", "category", "reviewed_at").agg(F.count(F.lit(1)).alias("copies"))
    winners = unique.groupBy(*KEY).agg(F.max(order).alias("_winner"))
    items = queue.groupBy(*KEY).agg(F.count_if(~F.col("resolved")).alias("_open"))
    named = F.coalesce(strip_ws(F.col("normalized_name")), F.lit("")) != ""
    effective = (F.col("action") == "junk") | ((F.col("action") == "accept") & named)
    outcome = (
        F.when(F.col("_open").isNull(), "orphan")
        .when(~order.eqNullSafe(F.col("_winner")), "superseded")
        .when(~effective, "no_effect")
        .when(F.col("_open") == 0, "already_closed")
        .otherwise("closed")
    )
    joined = unique.join(winners, KEY).join(items, KEY, "left").withColumn("outcome", outcome)
    closed = F.when(F.col("outcome") == "closed", F.col("_open")).otherwise(F.lit(0)).cast("long")
    return joined.select(*unique.columns, "outcome", closed.alias("closed_rows"))


def reviewer_scorecard(votes: DataFrame) -> DataFrame:
    """Per reviewer, their votes by action and how often other reviewers of the same items agree.

    A reviewer's last vote on an item counts.  Agreeing pairs are counted from
    the sizes of the groups that gave one answer, not listed.
    """
    last = F.max_by(F.struct("action", "normalized_name", "reviewed_at"),
                    F.struct("reviewed_at", _preference().alias("p"), "normalized_name"))
    cast = votes.groupBy(*KEY, "reviewer_id").agg(last.alias("v")).select(*KEY, "reviewer_id", "v.*")
    name = F.upper(F.coalesce(strip_ws(F.col("normalized_name")), F.lit("")))
    cast = cast.withColumn("_answer", F.when(F.col("action") == "accept", name).otherwise(F.lit("")))
    votes_on = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    same = F.count(F.lit(1)).over(Window.partitionBy(*KEY, "action", "_answer"))
    counted = cast.select("reviewer_id", "action", "reviewed_at", (votes_on - 1).alias("_others"), (same - 1).alias("_agreeing"))
    return counted.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("action") == "accept").alias("accepts"),
        F.count_if(F.col("action") == "junk").alias("junks"),
        F.count_if(F.col("action") == "skip").alias("skips"),
        F.count_distinct(F.to_date("reviewed_at")).alias("active_days"),
        F.sum("_others").alias("compared"),
        F.sum("_agreeing").alias("agreeing"),
        F.try_divide(F.sum("_agreeing"), F.sum("_others")).alias("agreement"),
    )


def promote_accepted_reviews(decisions: DataFrame, aliases: DataFrame) -> DataFrame:
    """New alias rows from accepted decisions whose text no alias key covers yet."""
    accepts = winning_decisions(decisions).where(
        (F.col("action") == "accept") & (F.coalesce(strip_ws(F.col("normalized_name")), F.lit("")) != "")
    ).select(
        strip_ws(F.col("raw_product_name")).alias("raw_text"),
        strip_ws(F.col("normalized_name")).alias("normalized_name"),
        F.nullif(F.col("category"), F.lit("")).alias("category"),
        "reviewed_at",
    ).withColumn("lookup_key", F.upper("raw_text"))
    known = alias_index(aliases).select("lookup_key")
    fresh = accepts.join(known, "lookup_key", "left_anti")
    row = F.struct("raw_text", "normalized_name", "category", "reviewed_at")
    best = fresh.groupBy("lookup_key").agg(
        F.max_by(row, F.struct("reviewed_at", "normalized_name")).alias("r")
    )
    return best.select("lookup_key", "r.raw_text", "r.normalized_name", "r.category", "r.reviewed_at")


def promoted_alias_rows(promoted: DataFrame, aliases: DataFrame) -> DataFrame:
    """Promoted aliases shaped as alias-table rows, with ids above the table's largest.

    The alias table is a small dictionary; only its largest id reaches the
    driver.
    """
    base = aliases.agg(F.max("id")).first()[0] or 0
    ranked = global_positions(promoted, [F.asc("lookup_key")], "_n")
    return ranked.select(
        (F.lit(base) + F.col("_n")).cast("int").alias("id"),
        "raw_text",
        F.lit(None).cast("string").alias("product_id"),
        "normalized_name", "category",
        F.lit("promoted from review").alias("notes"),
        F.col("reviewed_at").alias("created_at"),
    )


def open_items(queue: DataFrame) -> DataFrame:
    return queue.where(~F.col("resolved"))


def open_review_items(queue: DataFrame) -> DataFrame:
    """All unresolved queue rows, newest first, with their position for the review page."""
    order = [F.desc("queued_at"), F.asc("feature_id"), F.asc("raw_product_name"), F.asc("run_id")]
    ranked = global_positions(open_items(queue), order)
    return ranked.select(
        F.col("position").cast("long"), "feature_id", "raw_product_name", "flow_published_at", "queued_at", "run_id"
    )


def export_open_items(queue: DataFrame, path: str) -> None:
    """Write the open items as JSON lines for the review page, to a new folder ``path``."""
    open_review_items(queue).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def review_queue_collapsed(queue: DataFrame) -> DataFrame:
    """Open items collapsed across runs: times queued, runs, first and last queue time."""
    return open_items(queue).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("times_queued"),
        F.count_distinct("run_id").alias("runs"),
        F.min("queued_at").alias("first_queued_at"),
        F.max("queued_at").alias("last_queued_at"),
    )


def review_backlog_age(queue: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open items bucketed by whole days waited since first queued."""
    items = review_queue_collapsed(queue)
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("first_queued_at"))
    age = (micros / F.lit(86_400_000_000)).cast("long")
    bucket = (
        F.when(age >= 90, F.lit("90+"))
        .when(age >= 30, F.lit("30-89"))
        .when(age >= 7, F.lit("7-29"))
        .otherwise(F.lit("0-6"))
    )
    return items.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("items"),
        F.min("first_queued_at").alias("oldest_first_queued_at"),
    )


def review_decision_conflicts(decisions: DataFrame) -> DataFrame:
    """Items with two or more distinct decisions, and the decision that counts."""
    per = decisions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("decisions"),
        # Structs compare nulls as equal values, as the count requires.
        F.count_distinct(F.struct("action", "normalized_name", "category")).alias("distinct_decisions"),
    ).where(F.col("distinct_decisions") >= 2)
    win = winning_decisions(decisions).select(
        *KEY, F.col("action").alias("final_action"), F.col("normalized_name").alias("final_name")
    )
    return per.join(win, KEY)


def review_throughput_daily(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """Decisions per UTC day by action, nameless accepts and decisions on unknown items."""
    unique = decisions.distinct()
    known = queue.select(*KEY).distinct().withColumn("_known", F.lit(True))
    tagged = unique.join(known, KEY, "left")
    action = F.col("action")
    nameless = (action == "accept") & (F.coalesce(strip_ws(F.col("normalized_name")), F.lit("")) == "")
    return tagged.groupBy(F.to_date("reviewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(action == "accept").alias("accepts"),
        F.count_if(action == "junk").alias("junks"),
        F.count_if(action == "skip").alias("skips"),
        F.count_if(nameless).alias("nameless_accepts"),
        F.count_if(F.col("_known").isNull()).alias("orphans"),
    )


def open_queue_names(queue: DataFrame) -> DataFrame:
    """Distinct names of open items with their open counts and the text the cascade sees.

    ``stripped_name`` is the name stripped as extraction strips it.
    """
    return (
        open_items(queue)
        .groupBy("raw_product_name")
        .agg(F.count(F.lit(1)).alias("open_items"))
        .withColumn("stripped_name", strip_ws(F.col("raw_product_name")))
    )


def queue_vs_cascade_drift(open_names: DataFrame, resolved: DataFrame) -> DataFrame:
    """Open names that the current dictionaries now resolve.

    ``resolved`` is the cascade's per-name result over the stripped names of
    ``open_names``.
    """
    hits = resolved.where(F.col("match_method") != "no_match").select(
        F.col("raw_product_name").alias("stripped_name"), "match_method", "normalized_name", "product_id"
    )
    return open_names.join(hits, "stripped_name").select(
        "raw_product_name", "match_method", "normalized_name", "product_id", "open_items"
    )
