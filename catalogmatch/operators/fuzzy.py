"""Token-set similarity join between names and the catalog.

Both sides are dealt into blocks of bounded size, and every block of names
meets every block of rows once.  Within a pair of blocks, the lengths of common
tokens and the letters in common bound all scores at once, and leave few pairs
for the bit-parallel LCS.  If only the best rows of a name are asked for, those
found first rule out most others.

From a threshold of 85 on, all pairs are found by equi-joins instead:

* Pairs that share a token come from a join on the token.  Each pair is
  kept only at its smallest shared token, so no de-duplicating shuffle is
  needed, and is scored in Arrow batches.
* Pairs that share no token score ``200 * LCS / (la + lb)`` on the two
  space-joined token sets.  Similar texts have few edits, so one of several
  segments of the longer text occurs unchanged in the shorter one: an equi-join
  on segments finds all of them.  Below 85, segments would be of one or two
  letters.

The best row per name is a ``max_by`` aggregate with partial aggregation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.functions.similarity import block_scores, token_set_score_udf
from catalogmatch.functions.text import token_set
from catalogmatch.session import shared_dir

DEFAULT_THRESHOLD = 72.0

# Names and catalog rows that meet in one group.
NAMES_PER_BLOCK, ROWS_PER_BLOCK = 500, 4_096
# Where names are many, blocks hold up to so many times as many, as every block is sent all rows.
LARGEST_BLOCK = 16

# From this score on, segments are long enough to find similar texts by.
SEGMENT_THRESHOLD = 85.0
# Segments of texts up to this length are matched by place too; of longer ones, by their letters alone.
PLACED_LENGTH = 48

PAIR_SCHEMA = "l_key string, r_key string, score double"


def prepare_side(df: DataFrame, key: str, text: str, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """Key, token set and space-joined token set of each row's text."""
    toks = token_set(F.col(text))
    cols = [F.col(key).alias(f"{prefix}_key"), toks.alias(f"{prefix}_tokens"),
            F.array_join(toks, " ").alias(f"{prefix}_text")]
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in (keep or [])]
    return df.select(*cols)


def _score_shared(pairs: DataFrame, threshold: float) -> DataFrame:
    """Score pairs that share at least one token; keep those reaching ``threshold``.

    The score of a pair is one Arrow-batched function of the two space-joined
    token sets: per-pair set arithmetic in Python, the LCS vectorised over
    the batch.  Written as native array expressions, the optimizer inlines the
    intermediate arrays into the pushed-down bound filter and recomputes them
    many times per pair.
    """
    score = token_set_score_udf(float(threshold))(F.col("l_text"), F.col("r_text"))
    return pairs.select("l_key", "r_key", score.alias("score")).where(F.col("score").isNotNull())


def _shared_token_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs sharing a token, each kept once at its smallest shared token."""
    lt = left.select("l_key", "l_tokens", "l_text", F.explode("l_tokens").alias("_tok"))
    rt = right.select("r_key", "r_tokens", "r_text", F.explode("r_tokens").alias("_tok"))
    first_shared = F.array_min(F.array_intersect("l_tokens", "r_tokens"))
    return lt.join(rt, "_tok").where(F.col("_tok") == first_shared).drop("_tok")


def _block_pairs(left: DataFrame, right: DataFrame, threshold: float, top_k: int | None) -> DataFrame:
    """Scored pairs that reach ``threshold``, block by block.

    With ``top_k`` each group returns only its best rows per name, which
    include the best of all.
    """
    names = left.count()
    per_block = min(max(names // (4 * _partitions(left)), NAMES_PER_BLOCK), LARGEST_BLOCK * NAMES_PER_BLOCK)
    left_blocks = -(-names // per_block) or 1
    right_blocks = -(-right.count() // ROWS_PER_BLOCK) or 1

    def block(key: str, blocks: int):
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    names = left.select("l_key", "l_text", block("l_key", left_blocks).alias("_l"), every(right_blocks).alias("_r"))
    rows = right.select("r_key", "r_text", F.coalesce("r_ordinal", F.lit(0)).cast("long").alias("r_ordinal"),
                        every(left_blocks).alias("_l"), block("r_key", right_blocks).alias("_r"))
    # A stated number of partitions is not coalesced, so the scoring stays spread over all tasks.
    tasks = min(left_blocks * right_blocks, 4 * _partitions(left))

    def score(names: pa.Table, rows: pa.Table) -> pa.Table:
        texts = [[text or "" for text in side[c].to_pylist()] for side, c in ((names, "l_text"), (rows, "r_text"))]
        i, j, scores = block_scores(*texts, threshold, top_k, rows["r_ordinal"].to_numpy())
        return pa.table({"l_key": names["l_key"].take(pa.array(i)), "r_key": rows["r_key"].take(pa.array(j)), "score": pa.array(scores, pa.float64())})

    def groups(side: DataFrame):
        return side.repartition(tasks, "_l", "_r").groupBy("_l", "_r")

    return groups(names).cogroup(groups(rows)).applyInArrow(score, PAIR_SCHEMA)


def most_edits(letters, threshold: float):
    """The most letters that two texts of ``letters`` in all can differ in and still reach ``threshold``."""
    return F.floor((100.0 - threshold) / 100.0 * letters + 1e-6).cast("int")


def _segment_bounds(length, index, threshold: float):
    """Start and size of a segment of a text; there is one more than it can have edits."""
    count = most_edits(2 * length, threshold) + 1
    start = F.floor(index * length / count).cast("int")
    return start, (F.floor((index + 1) * length / count) - start).cast("int")


def segments(longer: DataFrame, threshold: float) -> DataFrame:
    """The segments of each text, keyed as ``probes`` looks them up."""
    n = F.length("text")
    cut = longer.select("*", n.alias("n"), F.explode(F.sequence(F.lit(0), most_edits(2 * n, threshold))).alias("i"))
    start, size = _segment_bounds(F.col("n"), F.col("i"), threshold)
    placed = F.col("n") <= PLACED_LENGTH
    n, i = (F.when(placed, F.col(c)).otherwise(0) for c in "ni")
    return cut.select("key", "words", F.xxhash64(n, i, F.substring("text", start + 1, size)).alias("segment"))


def probes(shorter: DataFrame, threshold: float) -> DataFrame:
    """The parts of each text that a segment of a similar text, at least as long, may equal.

    For each length and segment these are the parts that start no further away
    than edits before the segment can move it.
    """
    k = F.length("text")
    longest = F.floor(k * (200.0 - threshold) / threshold + 1e-6).cast("int")
    known = shorter.select("*", k.alias("k"), longest.alias("longest"))
    placed = known.where(F.col("k") <= PLACED_LENGTH).select("*", F.explode(F.sequence("k", F.least("longest", F.lit(PLACED_LENGTH)))).alias("n"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), most_edits(2 * F.col("n"), threshold))).alias("i"))
    start, size = _segment_bounds(F.col("n"), F.col("i"), threshold)
    edits, more = most_edits(F.col("k") + F.col("n"), threshold), F.col("n") - F.col("k")
    first = F.greatest(F.lit(0), F.col("start") - F.floor((edits + more) / 2).cast("int"))
    last = F.least(F.col("k") - F.col("size"), F.col("start") + F.floor((edits - more) / 2).cast("int"))
    placed = placed.select("*", start.alias("start"), size.alias("size")).select("*", first.alias("first"), last.alias("last")).where("first <= last")
    placed = placed.select("key", "text", "words", "n", "i", "size", F.explode(F.sequence("first", "last")).alias("at"))

    # The segments of long texts are of few sizes, whatever the length.
    rate = (100.0 - threshold) / 50.0
    sizes = range(int(PLACED_LENGTH / (rate * PLACED_LENGTH + 1)), int(1 / rate) + 2)
    free = known.where(F.col("longest") > PLACED_LENGTH).select("*", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    free = free.where("size <= k").select("key", "text", "words", F.lit(0).alias("n"), F.lit(0).alias("i"), "size", F.explode(F.sequence(F.lit(0), F.col("k") - F.col("size"))).alias("at"))
    return placed.unionByName(free).select("key", "words", F.xxhash64("n", "i", F.substring("text", F.col("at") + 1, F.col("size"))).alias("segment"))


def _segment_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Scored pairs without a shared token that reach ``threshold``, found by an equi-join on segments."""
    near = min(threshold, 98.0)  # texts without a shared token are never quite equal
    texts = [
        side.select(F.col(f"{p}_key").alias("key"), F.col(f"{p}_text").alias("text"), F.transform(f"{p}_tokens", lambda t: F.xxhash64(t)).alias("words"))
        .where("text <> ''") for side, p in ((left, "l"), (right, "r"))
    ]
    pairs = None
    for short, long, names in ((0, 1, "lr"), (1, 0, "rl")):
        a, b = (
            side.withColumnsRenamed({"key": f"{p}_key", "words": f"{p}_words"})
            for side, p in zip((probes(texts[short], near), segments(texts[long], near)), names, strict=True)
        )
        # Names with a common word often share segments too; they are left out here, before pairs are made distinct.
        found = a.join(b, "segment").where(~F.arrays_overlap("l_words", "r_words")).select("l_key", "r_key")
        pairs = found if pairs is None else pairs.union(found)
    whole = pairs.distinct().join(left.select("l_key", "l_text"), "l_key").join(right.select("r_key", "r_text"), "r_key")
    return _score_shared(whole, threshold)


def _written_once(side: DataFrame) -> DataFrame:
    """A side of the join in the shared folder, dealt evenly, as several plans read it."""
    shared_dir(side.sparkSession)
    return side.repartition(_partitions(side)).checkpoint()


def similarity_join(left: DataFrame, right: DataFrame, threshold: float, top_k: int | None = None) -> DataFrame:
    """``(l_key, r_key, score)`` for every pair with ``score >= threshold`` and ``score > 0``.

    ``left`` and ``right`` come from :func:`prepare_side` with prefixes ``l``
    and ``r``; ``right`` must carry ``r_ordinal``.  With ``top_k`` the pairs
    include the best per name, by score then ordinal, and leave out most others.
    """
    left = _written_once(left)
    if threshold < SEGMENT_THRESHOLD or top_k is not None:
        return _block_pairs(left, right, float(threshold), top_k)
    shared = _score_shared(_shared_token_pairs(left, right), threshold)
    return shared.unionByName(_segment_pairs(left, right, float(threshold))).where(F.col("score") > 0)


def catalog_side(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a name, prepared as the right side of the join."""
    return prepare_side(
        catalog.where(F.col("product_name").isNotNull()),
        "product_id", "product_name", "r",
        keep=["product_id", "product_name", "category", "npk_analysis", "ordinal"],
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _name_side(names: DataFrame) -> DataFrame:
    return prepare_side(names.select("raw_product_name").distinct(), "raw_product_name", "raw_product_name", "l")


def _with_catalog(hits: DataFrame, right: DataFrame) -> DataFrame:
    attrs = right.select("r_key", "r_product_name", "r_category", "r_npk_analysis", "r_ordinal")
    return hits.join(attrs, "r_key")


def fuzzy_match(names: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Best catalog row per name by token-set score, when it reaches ``threshold``.

    ``names`` has a ``raw_product_name`` column of stripped names.  Ties go to
    the lowest catalog ordinal.
    """
    right = catalog_side(catalog)
    hits = similarity_join(_name_side(names), right, threshold, top_k=1)
    best = _with_catalog(hits, right).groupBy("l_key").agg(
        F.max_by(
            F.struct("score", "r_product_name", "r_key", "r_category", "r_npk_analysis"),
            F.struct(F.col("score"), (-F.col("r_ordinal")).alias("o")),
        ).alias("b")
    )
    return best.select(
        F.col("l_key").alias("raw_product_name"),
        F.col("b.r_product_name").alias("normalized_name"),
        F.col("b.r_key").alias("product_id"),
        F.col("b.r_category").alias("category"),
        F.col("b.r_npk_analysis").alias("npk_analysis"),
        F.col("b.score").alias("score"),
        F.round(F.col("b.score") / 100.0, 4).alias("confidence"),
    )


def best_scores(names: DataFrame, catalog: DataFrame, floor: float) -> DataFrame:
    """Highest score per name over the catalog, for names whose best reaches ``floor``."""
    hits = similarity_join(_name_side(names), catalog_side(catalog), floor, top_k=1)
    return hits.groupBy(F.col("l_key").alias("raw_product_name")).agg(F.max("score").alias("best"))


def top_candidates(names: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best catalog rows per name with a positive score, by score then ordinal."""
    right = catalog_side(catalog)
    hits = similarity_join(_name_side(names), right, 0.0, top_k=k)
    ranked = _with_catalog(hits, right).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("l_key").orderBy(F.desc("score"), F.asc("r_ordinal"))),
    )
    return ranked.where(F.col("rank") <= k).select(
        F.col("l_key").alias("raw_product_name"),
        F.col("rank").cast("int"),
        F.col("r_key").alias("product_id"),
        F.col("r_product_name").alias("product_name"),
        "score",
    )


def similar_catalog_names(catalog: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Pairs of distinct catalog products whose names score at least ``threshold``."""
    named = catalog.where(F.col("product_name").isNotNull())
    left = prepare_side(named, "product_id", "product_name", "l")
    right = catalog_side(catalog)
    hits = similarity_join(left, right, threshold)
    names = named.select("product_id", "product_name")
    return (
        hits.where(F.col("l_key") < F.col("r_key"))
        .join(names.withColumnsRenamed({"product_id": "l_key", "product_name": "name_a"}), "l_key")
        .join(names.withColumnsRenamed({"product_id": "r_key", "product_name": "name_b"}), "r_key")
        .select(
            F.col("l_key").alias("product_a"), F.col("r_key").alias("product_b"), "name_a", "name_b", "score"
        )
    )
