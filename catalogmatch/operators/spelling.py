"""Links between names that are spelled alike, for finding groups of them.

Only which names are connected matters, not how.  So names that are all alike
by the same words or letters are each linked to one of them, and no list of
their pairs is made:

* If the words that two names share make up most of one of them, the names are
  alike.  All names that hold these words are linked to one that they make up.
* Short names are alike if few letters must go from both to make them equal,
  words in common left aside.  Names are grouped by what remains of them
  without up to two letters, and linked to the one that lost the fewest.
  Longer names are grouped by what remains of their rarest word.
* Longer names are then compared one by one with those that share a word or a
  segment, unless both are connected by now.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.functions.similarity import token_set_score_udf
from catalogmatch.functions.text import token_set
from catalogmatch.operators.components import connected_components
from catalogmatch.operators.fuzzy import most_edits, probes, segments
from catalogmatch.session import shared_dir

# Letters that are left out of a short name at most.
LEFT_OUT = 2
# Short names have no more letters than this, however few edits the threshold allows.
LONGEST_SHORT = 16
# Names of up to so many words are looked at by all subsets of them. Short names have no more words.
FEW_WORDS = 8
# The rarest word of a longer name is looked at without any of its letters if it has up to so many.
LETTERS_OF_RAREST = 8


def _short(threshold: float) -> int:
    """The most letters of a name that can only lose ``LEFT_OUT`` of them and still be alike to another."""
    if threshold >= 100.0:
        return LONGEST_SHORT
    return min(LONGEST_SHORT, math.ceil((LEFT_OUT + 1) * (200.0 - threshold) / (200.0 - 2 * threshold) - 1e-6) - 1)


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _chosen(words: Column, subset: Column, bit: int) -> Column:
    """The words whose bit in the number ``subset`` is ``bit``."""
    return F.filter(words, lambda word, i: F.getbit(subset, i) == F.lit(bit))


def _subsets(words: Column, last: int) -> Column:
    """Numbers of the subsets of some words; ``last`` is -1 for all, -2 without the whole set."""
    return F.sequence(F.lit(0), (F.pow(F.lit(2), F.size(words)) + F.lit(last)).cast("int"))


def _prepared(names: DataFrame, threshold: float) -> DataFrame:
    """Each name with its distinct words in order and from rarest to most frequent."""
    sets = names.select(F.col("raw_product_name").alias("name")).distinct().select("name", token_set(F.col("name")).alias("words"))
    words = sets.select("name", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"])
    known = words.join(counts, "word").groupBy("name").agg(rarest.alias("rarest"))
    known = known.select("name", F.array_sort("rarest").alias("words"), "rarest").withColumn("text", _joined(F.col("words")))
    return known.select("*", F.length("text").alias("letters"), (F.size("words") > FEW_WORDS).alias("many"), (F.length("text") > _short(threshold)).alias("long"))


def _links_by_words(known: DataFrame, threshold: float) -> DataFrame:
    """Links between names whose common words make up most of one of them.

    Of names with many words only the most frequent ones are tried.
    """
    few = known.where("not many").select("*", F.explode(_subsets(F.col("rarest"), -1)).alias("subset"))
    few = few.select("name", "letters", _chosen(F.col("rarest"), F.col("subset"), 1).alias("part"))
    many = known.where("many").select("*", F.explode(F.sequence(F.lit(1), F.size("rarest"))).alias("start"))
    many = many.select("name", "letters", F.slice("rarest", F.col("start"), F.size("rarest")).alias("part"))
    size = F.length(_joined(F.col("part")))
    enough = (size > 0) & (100.0 - 100.0 * (F.col("letters") - size) / (F.col("letters") + size) >= threshold)
    parts = few.unionByName(many).where(enough).groupBy("part").agg(F.min("name").alias("dst"))
    holders = known.select(F.col("name").alias("src"), "rarest", F.explode("rarest").alias("word"))
    found = holders.join(parts.withColumn("word", F.col("part")[0]), "word").where("src != dst and size(array_except(part, rarest)) = 0")
    return found.select("src", "dst").distinct()


def _remainders(short: DataFrame, threshold: float) -> DataFrame:
    """What is left of each name without up to two letters, for each choice of words that stay whole.

    ``most`` is how many letters two names with this remainder may have lost in all.
    """
    words, subset = F.col("words"), F.col("subset")
    split = short.select("name", "letters", "words", F.explode(_subsets(words, -2)).alias("subset"))
    split = split.select("name", "letters", _joined(_chosen(words, subset, 1)).alias("whole"), _joined(_chosen(words, subset, 0)).alias("rest"))
    lost = F.floor(F.col("letters") * (200.0 - 2 * threshold) / (200.0 - threshold) + 1e-6).cast("int")
    second = F.when(lost > 0, F.length("rest")).otherwise(0)
    cut = split.select("*", lost.alias("_lost"), F.explode(F.sequence(F.lit(0), second)).alias("q"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.when(F.col("_lost") > 1, F.greatest(F.col("q") - 1, F.lit(0))).otherwise(0))).alias("p"))
    # Places count from 1, and 0 leaves out nothing.
    rest, p, q = F.col("rest"), F.col("p"), F.col("q")
    kept = F.concat(F.substr(rest, F.lit(1), p - 1), F.substr(rest, p + 1, q - p - 1), F.substr(rest, q + 1))
    gone = (p > 0).cast("int") + (q > 0).cast("int")
    return _keyed(cut, kept, gone, threshold)


def _remainders_of_rarest(long: DataFrame, threshold: float) -> DataFrame:
    """The same for what is left of only the rarest word, without any number of its letters."""
    word, subset = F.col("rarest")[0], F.col("subset")
    split = long.select("name", "letters", _joined(F.array_remove("words", word)).alias("whole"), word.alias("rest")).where(F.length("rest") <= LETTERS_OF_RAREST)
    letters = F.transform(F.sequence(F.lit(1), F.length("rest")), lambda i: F.substr("rest", i, F.lit(1)))
    cut = split.select("*", letters.alias("each")).select("*", F.explode(_subsets(F.col("each"), -1)).alias("subset"))
    return _keyed(cut, F.array_join(_chosen(F.col("each"), subset, 0), ""), F.bit_count(subset), threshold)


def _keyed(cut: DataFrame, kept: Column, gone: Column, threshold: float) -> DataFrame:
    most = F.floor((F.col("letters") - gone) * (200.0 - 2 * threshold) / threshold + 1e-6).cast("int")
    return cut.select("name", F.xxhash64("whole", kept).alias("remainder"), gone.alias("gone"), most.alias("most")).where("gone <= most")


def _alike(pairs: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs ``(src, dst)`` with ``alike``: whether they score at least ``threshold``."""
    texts = [_joined(token_set(F.col(c))) for c in ("src", "dst")]
    return pairs.distinct().select("src", "dst", token_set_score_udf(float(threshold))(*texts).isNotNull().alias("alike"))


def _links_by_letters(known: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all short names with few different letters, and many of the longer ones."""
    remainders = _remainders(known.where("not long"), threshold).unionByName(_remainders_of_rarest(known.where("long"), threshold))
    first = F.first(F.struct("gone", "name")).over(Window.partitionBy("remainder").orderBy("gone", "name"))
    stars = remainders.withColumn("first", first).where("name != first.name and gone + first.gone <= most")
    tried = _alike(stars.select(F.col("name").alias("src"), F.col("first.name").alias("dst")), threshold).checkpoint()
    links = tried.where("alike").select("src", "dst")
    # Words in common can stand in another order among the letters. Such names meet all others of their groups.
    apart = tried.where("not alike").select(F.col("src").alias("name")).distinct()
    if apart.isEmpty():
        return links
    mine = _remainders(known.where("not long").join(apart, "name", "left_semi"), threshold).select(F.col("name").alias("src"), "remainder")
    pairs = remainders.select(F.col("name").alias("dst"), "remainder").join(mine, "remainder").where("src != dst").select("src", "dst")
    return links.unionByName(_alike(pairs, threshold).where("alike").select("src", "dst"))


def _pairs_across(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs of rows with equal ``key`` that belong to different groups.

    The largest group of a key never meets itself, so one group of many names costs no more than its size.
    """
    sizes = right.groupBy(key, F.col("r_group").alias("g")).agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy(key).agg(F.max_by("g", F.struct("n", "g")).alias("largest"))
    a = left.join(largest, key).withColumn("in_largest", F.explode(F.when(F.col("l_group") == F.col("largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    b = right.join(largest, key).withColumn("in_largest", F.col("r_group") == F.col("largest"))
    return a.drop("largest").join(b.drop("largest"), [key, "in_largest"]).where("l_group != r_group")


def _side(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.withColumnsRenamed({c: f"{prefix}_{c}" for c in ("name", "group", "words", "letters", "many")})


def _links_of_long(known: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links between long names and others of different ``groups``, found pair by pair."""
    rows = known.drop("rarest").join(groups, "name").checkpoint()
    long = rows.where("long")

    words = [_side(side.select("name", "group", "words", "letters", "many", F.explode("words").alias("word")), p) for side, p in ((long, "l"), (rows, "r"))]
    alike_in_length = most_edits(F.col("l_letters") + F.col("r_letters"), threshold) >= F.abs(F.col("l_letters") - F.col("r_letters"))
    shared = _pairs_across(*words, "word").where(F.col("l_many") | F.col("r_many") | alike_in_length)
    shared = shared.where(F.col("word") == F.array_min(F.array_intersect("l_words", "r_words")))

    near = min(threshold, 98.0)  # texts without a shared word are never quite equal
    hashed = [side.select(F.struct("name", "group").alias("key"), "text", F.transform("words", lambda w: F.xxhash64(w)).alias("words")) for side in (long, rows)]
    long_enough = F.floor(F.length("text") * (200.0 - near) / near + 1e-6) > _short(threshold)
    parts = [_side(side.select("key.*", "words", "segment"), p) for side, p in ((segments(hashed[0], near), "l"), (probes(hashed[1].where(long_enough), near), "r"))]
    unshared = _pairs_across(*parts, "segment").where(~F.arrays_overlap("l_words", "r_words"))
    pairs = [found.select(F.col("l_name").alias("src"), F.col("r_name").alias("dst")) for found in (shared, unshared)]
    return _alike(pairs[0].unionByName(pairs[1]), threshold).where("alike").select("src", "dst")


def spelling_links(names: DataFrame, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that connect the same names as all pairs that score at least ``threshold``."""
    shared_dir(names.sparkSession)
    known = _prepared(names, threshold).checkpoint()
    links = _links_by_words(known, threshold).unionByName(_links_by_letters(known, threshold))
    groups = connected_components(known.select(F.col("name").alias("node")), links).select(F.col("node").alias("name"), F.col("component").alias("group")).checkpoint()
    joined = groups.where("name != group").select(F.col("name").alias("src"), F.col("group").alias("dst"))
    return joined.unionByName(_links_of_long(known, groups, threshold))
