"""Find credentials in text through a trigram index, with Spark's own functions.

For each rule, the trigrams that any match must contain are derived from its
expression. An inverted index holds, for each such trigram, the texts that have
it; intersecting its postings gives the texts in which a rule can match, and
only there the expression runs. A rule without mandatory trigrams runs on every
text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.llm.frames import stored
from catalogmatch.llm.spans import located, masked


@dataclass(frozen=True)
class Rule:
    name: str
    pattern: str
    #: Least length of the group ``group`` of a match; shorter ones are dropped.
    length: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # A whole run of hexadecimal digits.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", r"://[A-Za-z0-9._-]{1,64}:[^\s:@/]{4,128}@"),
)
#: Texts of a group that are kept apart as literal alternatives while trigrams are derived.
_MOST_LITERALS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams a match must contain, in lower case: all those of one of the returned sets.

    An empty set among them means that a match need not contain any.
    """
    from re import _parser

    options = [frozenset()]
    runs = [""]

    def flush() -> None:
        """Require the trigrams of the literal text gathered so far."""
        nonlocal options, runs
        needed = {frozenset(run[i : i + 3] for i in range(len(run) - 2)) for run in runs}
        options = [a | b for a, b in product(options, {frozenset()} if frozenset() in needed else needed)]
        runs = [""]

    def literals(items) -> list[str] | None:
        """Every text that the items match, or None where that isn't a short list."""
        texts = [""]
        for kind, value in items:
            kind = str(kind)
            if kind == "LITERAL":
                more = [chr(value).lower()]
            elif kind == "SUBPATTERN":
                more = literals(value[3])
            elif kind == "BRANCH":
                parts = [literals(branch) for branch in value[1]]
                more = None if None in parts else [x for part in parts for x in part]
            elif kind == "MAX_REPEAT" and value[1] <= 1:
                inner = literals(value[2])
                more = None if inner is None else inner + [""] * (value[0] == 0)
            elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                more = [chr(v).lower() for _, v in value]
            else:
                more = None
            if more is None or len(texts) * len(more) > _MOST_LITERALS:
                return None
            texts = [a + b for a in texts for b in more]
        return texts

    for item in _parser.parse(pattern):
        found = literals([item])
        if found is None or len(runs) * len(found) > _MOST_LITERALS:
            flush()
            found = found or [""]
        runs = sorted({a + b for a in runs for b in found})
    flush()
    return sorted(set(options), key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, key) of the given trigrams over ``texts`` (key, body)."""
    lower = texts.select("key", F.lower("body").alias("body"))
    present = F.array_compact(F.array(*[F.when(F.col("body").contains(t), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode(present).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The indexed rules that can match in each text, as (key, rules)."""
    terms = [
        (rule.name, k, trigram, len(option))
        for rule in rules for k, option in enumerate(trigram_query(rule.pattern)) for trigram in sorted(option)
    ]
    query = texts.sparkSession.createDataFrame(terms, "rule string, option int, trigram string, needed int")
    postings = trigram_index(texts, sorted({t for _, _, t, _ in terms}))
    return (
        postings.distinct().join(F.broadcast(query), "trigram")
        .groupBy("key", "rule", "option").agg(F.count("*").alias("found"), F.min("needed").alias("needed"))
        .where("found = needed").groupBy("key").agg(F.collect_set("rule").alias("rules"))
    )


def secrets(documents: DataFrame, text: str = "text", keep: list[str] | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``: kind, start and end of each credential, by start, then by rule as listed.

    Spans of one rule never overlap. A null or empty text has none. ``keep``
    names the columns to return beside it, all by default; a column named
    ``spans`` is replaced.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() != "spans"]
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(*kept, body.alias("__body")).withColumn("__key", F.xxhash64("__body"))
    everywhere = {rule.name for rule in rules if frozenset() in trigram_query(rule.pattern)}
    indexed = tuple(rule for rule in rules if rule.name not in everywhere)
    # Copies of a text share a key; a text that shares one by chance is searched in vain.
    possible = stored(candidates(documents.select(F.xxhash64(body).alias("key"), body.alias("body")), indexed), "candidates")
    rows = rows.join(possible.withColumnsRenamed({"key": "__key", "rules": "__rules"}), "__key", "left")

    def matches(rule: Rule) -> Column:
        searched = F.col("__body")
        if rule.name not in everywhere:
            searched = F.when(F.array_contains("__rules", rule.name), searched).otherwise("")
        return F.regexp_extract_all(searched, F.lit(rule.pattern), F.lit(0)).alias(f"__{rule.name}")

    rows = rows.select(*kept, "__body", *[matches(rule) for rule in rules])

    def spans(order: int, rule: Rule) -> Column:
        found = located(F.col("__body"), rule.pattern, F.col(f"__{rule.name}"))
        if rule.length:
            found = F.filter(found, lambda s: F.length(F.regexp_extract(s["found"], rule.pattern, rule.group)) >= rule.length)
        return F.transform(found, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"], F.lit(rule.name).alias("kind")))

    ordered = F.array_sort(F.concat(*[spans(k, rule) for k, rule in enumerate(rules)]))
    return rows.select(*kept, F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def without_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, each credential in the text replaced by ``mask``."""
    return (
        secrets(documents.withColumnRenamed("spans", "__spans") if "spans" in documents.columns else documents, text)
        .withColumn(text, masked(F.col(text), F.col("spans"), mask)).drop("spans")
        .withColumnRenamed("__spans", "spans").select(*documents.columns)
    )
