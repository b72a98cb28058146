"""Shared table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashflow.session import use_utc
from hashflow.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic records (``post_messages``)."""
    use_utc(spark)
    return read_table(spark, data_dir, "post_messages")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus (``posts``)."""
    use_utc(spark)
    return read_table(spark, data_dir, "posts")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
