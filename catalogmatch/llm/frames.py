"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch import session

#: Text bytes that one step works on at once; a longer text is a step of its own.
BLOCK_BYTES = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs one read, and gives the
    planner the table's true size.
    """
    path = session.new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str = "doc_id", parts: int = 5) -> Column:
    """The fold of a row: crc32 of the id's text, modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Cut Arrow batches into slices of at most ``size`` bytes of text; null texts become empty."""
    import numpy as np

    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        first = 0
        while first < len(column):
            last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield batch.slice(first, last - first), column.slice(first, last - first)
            first = last


def with_columns(
    df: DataFrame, text: str, schema: str, compute: Callable[[pa.LargeStringArray], dict], keep: list[str] | None = None
) -> DataFrame:
    """Add the columns of ``schema`` that ``compute`` derives from each text.

    ``keep`` names the input columns that stay, all by default. A new column
    replaces an input column of the same name, whatever its case.
    """
    import numpy as np
    from pyspark.sql import types as T

    session.ship_package(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    names = {field.name.lower() for field in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    work = "__text"
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(work))
    types = [pa_type(field.dataType) for field in added]

    def run(batches):
        for batch, texts in blocks(batches, work):
            found = compute(texts)
            columns = [batch.column(c) for c in kept]
            for field, kind in zip(added, types, strict=True):
                value = found[field.name]
                columns.append(value.cast(kind) if isinstance(value, pa.Array) else pa.array(np.asarray(value), kind))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *[f.name for f in added]])

    return source.mapInArrow(run, T.StructType([*[source.schema[c] for c in kept], *added]))


def pa_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
