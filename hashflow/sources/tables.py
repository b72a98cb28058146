"""Parquet tables stored one folder or file per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tag pool is a fixed parameter table; refuse anything far larger than a pool.
MAX_POOL_TAGS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tag_pool(spark: SparkSession, data_dir: str) -> list[str]:
    """The pool's tags in slot order, as a small driver-side list.

    The pool is a bounded parameter (ten tags); its size is checked before use.
    """
    rows = (read_table(spark, data_dir, "tag_pool").where("tag is not null")
            .orderBy("slot", "tag").select("tag").limit(MAX_POOL_TAGS + 1).collect())
    if len(rows) > MAX_POOL_TAGS:
        raise ValueError(f"tag pool holds more than {MAX_POOL_TAGS} tags")
    return [r.tag for r in rows]
