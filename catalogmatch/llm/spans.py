"""Where a regular expression matches in a text, with Spark's own functions.

Positions count code points from 0, and an end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches whose positions are added up in one go; keeps texts with very many matches linear.
_STEP = 256
#: Characters before a match that are kept with it.
BEFORE = 40
_SPAN = "array<struct<start:int,end:int,found:string,before:string>>"


def located(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` (``regexp_extract_all`` of the whole pattern) with their places.

    Each has ``start``, ``end``, ``found`` and ``before``, the last ``BEFORE``
    characters between it and the previous match. Matches that only separators
    part form a list, and all have what stands before the first of them.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        before = F.when(part["before"].rlike(r"[\p{L}\p{N}]"), F.right(part["before"], F.lit(BEFORE))).otherwise(state["before"])
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), before.alias("before"), F.concat(state["out"], F.array(span)).alias("out"))

    def add_step(state: Column, first: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["before"].alias("before"), F.array().cast(_SPAN).alias("out"))
        step = F.aggregate(F.slice(parts, first, F.least(F.lit(_STEP), F.size(found) - first + 1)), start, add)
        return F.struct(step["at"].alias("at"), step["before"].alias("before"), F.concat(state["out"], F.array(step["out"])).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{_SPAN}>").alias("out"))
    steps = F.sequence(F.lit(1), F.size(found), F.lit(_STEP))
    spans = F.aggregate(steps, begin, add_step, lambda state: F.flatten(state["out"]))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPAN))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span replaced by ``mask``; spans in order of their start, overlapping ones as one."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return (
            F.when(span["start"] >= acc["at"], F.struct(span["end"].alias("at"), F.concat(acc["out"], F.array(gap, F.lit(mask))).alias("out")))
            .otherwise(F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["out"].alias("out")))
        )

    def join(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, state, add, join)).otherwise(text)
