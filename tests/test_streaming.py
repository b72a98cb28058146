"""Streaming jobs on small hand-built record files."""

import datetime as dt
import glob
import json
import os
import tempfile

from hashflow.operators.totals import TagTotals
from hashflow.schema import RECORD_SCHEMA
from hashflow.session import ROCKSDB_PREALLOCATE, use_rocksdb_state

DAY = dt.datetime(2024, 1, 1)


def _records(spark, rows, start_offset=0):
    data = [(0, start_offset + i, ts, 0, "t", None, json.dumps(p).encode()) for i, (ts, p) in enumerate(rows)]
    # One file per call, so each call is one arrival.
    return spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_repeated_merge_is_skipped(spark):
    totals = TagTotals(spark, _folder())
    inc = spark.createDataFrame([("a", 2), (None, 1)], "hashtag string, count bigint")
    assert totals.merge("i1", inc)
    assert not totals.merge("i1", inc)
    assert totals.merge("i2", spark.createDataFrame([("a", 1), ("b", 4)], "hashtag string, count bigint"))
    assert sorted((r.hashtag or "", r["count"]) for r in totals.current().collect()) == [("", 1), ("a", 3), ("b", 4)]


def test_state_reserves_no_disk_unless_the_session_says_so(spark):
    before = spark.conf.get(ROCKSDB_PREALLOCATE, None)
    try:
        for chosen, then in ((None, "false"), ("true", "true")):
            spark.conf.set(ROCKSDB_PREALLOCATE, chosen) if chosen else spark.conf.unset(ROCKSDB_PREALLOCATE)
            use_rocksdb_state(spark)
            assert spark.conf.get(ROCKSDB_PREALLOCATE) == then
    finally:
        spark.conf.set(ROCKSDB_PREALLOCATE, before) if before else spark.conf.unset(ROCKSDB_PREALLOCATE)
