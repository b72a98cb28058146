"""Payloads, ids and times that lenient parsing would let through; all made up for the test."""

import datetime as dt
import json
import tempfile

import pytest
from hashflow.operators.decode import parse_fields
from hashflow.schema import POST_SCHEMA, RECORD_SCHEMA


def test_quoted_numbers_that_are_not_finite_are_no_scores(spark):
    payloads = ['{"viral_score":0.5}', '{"viral_score":"NaN"}', '{"viral_score":"Infinity"}', '{"viral_score":"-Infinity"}', "{}"]
    rows = parse_fields(spark.createDataFrame([(p.encode(),) for p in payloads], "value binary"), ["viral_score"]).collect()
    assert [r.viral_score for r in rows] == [0.5, None, None, None, None]


def _tables(spark, payloads, post):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(0, i, dt.datetime(2024, 1, 1), 0, "t", None, p.encode()) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/post_messages.parquet")
    spark.createDataFrame([post], POST_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([(1, 0, 1)], "run_id long, first_partition int, partition_count int").write.parquet(f"{folder}/producer_runs.parquet")
    return folder
