"""The stored post corpus: JSON (array or lines) and Parquet files.

A corpus is an ordered list of posts. Its order matters to the producer, which
numbers rows by their stored position, so ``with_stored_position`` recovers that
order from file names and row indexes without a global sort.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashflow.schema import POST_COLUMNS, POST_SCHEMA


def read_posts(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """Read a JSON corpus with the seven-field post schema, no inference.

    ``json_array`` reads files that each hold one JSON array of posts (one task per
    file); otherwise files are JSON Lines and split freely.
    """
    return spark.read.schema(POST_SCHEMA).option("multiLine", json_array).json(path)


def write_posts(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Save posts as JSON Lines or Parquet, replacing earlier output. Nulls are kept."""
    writer = df.select(*POST_COLUMNS).write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)


def replace_posts(df: DataFrame, path: str, state: str) -> DataFrame:
    """Save posts as the newest version at ``path``, one table per value of the ``state`` column; returns that version.

    Earlier versions stay on disk, and stay in force if the write fails.
    """
    version = time.time_ns()
    df.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", state).parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField("version", T.LongType())])
    return df.sparkSession.read.schema(schema).parquet(path).where(F.col("version") == version).drop("version")


def _json_array_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's JSON objects into one JSON array, one element per line."""
    first = True
    for pdf in batches:
        if pdf.empty:
            continue
        sep = pd.Series([","] * len(pdf), index=pdf.index)
        if first:
            sep.iloc[0] = "["
            first = False
        yield pd.DataFrame({"line": sep + pdf["j"]})
    if not first:
        yield pd.DataFrame({"line": ["]"]})


def write_posts_json_arrays(df: DataFrame, path: str) -> None:
    """Save posts as JSON array files, replacing earlier output.

    Each task writes one file holding one JSON array of its posts, so writing
    stays parallel; reading the folder with ``read_posts(..., json_array=True)``
    returns every post.
    """
    objs = df.select(F.to_json(F.struct(*POST_COLUMNS), {"ignoreNullFields": "false"}).alias("j"))
    objs.mapInPandas(_json_array_lines, "line string").write.mode("overwrite").text(path)


def with_stored_position(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Add ``seq``, the 1-based position of each row in stored order.

    ``df`` must come straight from a Parquet scan. Stored order is file name, then
    row index within the file. Rows are numbered from per-file counts (one small
    row per file), so no global sort or single-task window is needed.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("_file", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_start"))
    return (located.join(F.broadcast(starts), "_file")
            .withColumn(seq, F.col("_start") + F.col("_row") + F.lit(1))
            .drop("_file", "_row", "_start"))


def with_read_position(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Add ``seq``, the 1-based stored position, for file sources without row indexes (JSON).

    ``df`` must come straight from a file scan. Rows are ordered by file, then by
    the start of the split they were read from, then by read order inside the
    split (a split is always read by one task, front to back). Per-split sizes
    (one small row per split) give each split's first position.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mono"))
    per_split = located.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_split.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_start"))
    return (located.join(F.broadcast(starts), ["_file", "_block"])
            .withColumn(seq, F.col("_start") + F.col("_mono") - F.col("_first") + F.lit(1))
            .drop("_file", "_block", "_mono", "_first", "_start"))


def corpus_files_summary(df: DataFrame) -> DataFrame:
    """Rows and size in MiB of the files behind a scanned corpus (repeated rows count)."""
    per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) \
        .groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
    return per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("posts"),
                        (F.coalesce(F.sum("s"), F.lit(0)) / F.lit(1048576)).cast("double").alias("size_mib"))
