"""Dense 1-based positions over a total order, without funnelling rows into one task.

A window ordered over the whole table runs in a single task.  Here the rows
are range-partitioned and sorted by Spark's global sort, each row takes its
index inside its sorted partition, and a small table of per-partition counts
supplies each partition's offset.  The sorted rows are checkpointed first so
that partition boundaries cannot move between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a ``name`` column numbering its rows 1..n in ``order``."""
    from catalogmatch.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    staged = ordered.withColumn("_part", part).withColumn("_local", local)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = staged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_mid", "_part", "_local", "_offset"
    )
