"""Hand-built rows for each operator's edge cases."""

import datetime as dt
import json
from pyspark.sql import types as T
from hashflow.functions.time import display_time, iso_time, next_tick, parse_iso_time, tick_floor
from hashflow.operators.counts import count_tags, leaderboard
from hashflow.operators.decode import decode_posts, explode_tags, tag_records
from hashflow.operators.enrich import add_engagement, add_viral_score, assign_batches, stamp_ingest
from hashflow.schema import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1)

# Payloads of other clients, made up for the test: good, repeated, cased, empty,
# null, missing, wrongly typed, null element, number element, bad field, not JSON,
# SQL null, extra field, truncated and array payloads.
DIRTY = [
    '{"hashtags":["tech","news"]}', '{"hashtags":["tech","tech"]}', '{"hashtags":["Tech"]}',
    '{"hashtags":[]}', '{"hashtags":null}', '{"id":"6"}', '{"hashtags":"tech"}',
    '{"hashtags":["food",null]}', '{"hashtags":[7]}', '{"likes":"many","hashtags":["news"]}',
    'not json', None, '{"text":"x #music","hashtags":["food"],"extra":1}',
    '{"hashtags":["tech"],"likes":', '[{"hashtags":["tech"]}]',
]


def records(spark, payloads, times=None):
    rows = [(0, i, (times[i] if times else T0), 0, "t", None, None if p is None else p.encode())
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_dirty_payloads_decode_and_count(spark):
    decoded = {r.offset: r for r in decode_posts(records(spark, DIRTY)).collect()}
    assert decoded[0].hashtags == ["tech", "news"] and not decoded[0].corrupt
    assert decoded[1].hashtags == ["tech", "tech"]
    assert decoded[3].hashtags == [] and decoded[4].hashtags is None and not decoded[4].corrupt
    assert decoded[6].hashtags is None and decoded[6].corrupt
    assert decoded[7].hashtags == ["food", None]
    assert decoded[8].hashtags == ["7"]
    assert decoded[9].hashtags == ["news"] and decoded[9].corrupt and decoded[9].likes is None
    assert decoded[10].corrupt and decoded[10].hashtags is None
    assert decoded[11].hashtags is None and not decoded[11].corrupt
    assert decoded[12].hashtags == ["food"] and not decoded[12].corrupt
    assert decoded[13].corrupt and decoded[13].hashtags is None
    assert decoded[14].corrupt and decoded[14].hashtags is None
    counts = {r.hashtag: r["count"] for r in count_tags(explode_tags(tag_records(records(spark, DIRTY)))).collect()}
    assert counts == {"tech": 3, "food": 2, "news": 2, "7": 1, "Tech": 1, None: 1}


def test_invalid_utf8_becomes_replacement_character(spark):
    raw = b'{"hashtags":["caf\xe9"]}'
    df = spark.createDataFrame([(0, 0, T0, 0, "t", None, raw)], RECORD_SCHEMA)
    assert tag_records(df).first().hashtags == ["caf�"]


def test_ties_rank_by_tag_and_null_last(spark):
    df = spark.createDataFrame([("news", 2), ("tech", 1), ("food", 1), ("music", 1), (None, 1), ("zz", 2)],
                               "hashtag string, count bigint")
    ranked = sorted(leaderboard(df).collect(), key=lambda r: r["rank"])
    assert [r.hashtag for r in ranked] == ["news", "zz", "food", "music", "tech", None]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]


def test_engagement_positions_restart_per_batch(spark):
    rows = [(1, 0, 0), (50, 10, 5), (51, 10, 5), (100, 500, 100), (101, 10, 5), (2251, 10, 5)]
    df = spark.createDataFrame(rows, "seq long, likes int, retweets int")
    out = {r.seq: r for r in add_viral_score(add_engagement(assign_batches(df, 100))).collect()}
    assert (out[1].total_likes, out[1].total_retweets, out[1].viral_score) == (0, 0, 0.0)
    assert (out[50].total_likes, out[50].total_retweets, out[50].viral_score) == (59, 54, 0.113)
    assert (out[51].total_likes, out[51].total_retweets, out[51].viral_score) == (60, 5, 0.065)
    assert (out[100].total_likes, out[100].total_retweets, out[100].viral_score) == (599, 149, 0.748)
    assert (out[101].pos, out[101].total_likes, out[101].viral_score) == (0, 10, 0.015)
    big = {r.seq: r for r in assign_batches(df, 2250).collect()}
    assert (big[2251].batch_no, big[2251].pos) == (1, 0) and (big[101].batch_no, big[101].pos) == (0, 100)


def test_stamps_have_six_decimals(spark):
    df = assign_batches(spark.createDataFrame([(1,), (8,)], "seq long"), 7)
    out = {r.seq: r for r in stamp_ingest(df, 1_706_745_600_000_000, 2.0).collect()}
    assert out[1].streaming_timestamp == "2024-02-01T00:00:00.000000"
    assert out[1].batch_id == "1706745600.000000-0"
    assert out[8].batch_id == "1706745602.000000-0"


def test_ticks_are_strictly_later(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 4, 999999), dt.datetime(2024, 1, 1, 0, 0, 5)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = df.select(tick_floor("ts").alias("f"), next_tick("ts").alias("n")).collect()
    assert [r.n.second for r in got] == [5, 5, 10]
    assert [r.f.second for r in got] == [0, 0, 5]


def test_iso_labels(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:07.179575",), ("2024-01-01T00:00:07",),
                                ("2024/01/01 00:00:07",), ("2024-01-01T00:00:07.5",), (None,)], "s string")
    got = df.select(parse_iso_time("s").alias("t")).select(iso_time("t").alias("i"), display_time("t").alias("d")).collect()
    assert [r.i for r in got] == ["2024-01-01T00:00:07.179575", "2024-01-01T00:00:07.000000", None,
                                  "2024-01-01T00:00:07.500000", None]
    assert got[0].d == "2024-01-01 00:00:07"


def test_stored_positions_continue_across_files(spark):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from hashflow.sources.corpus import with_stored_position
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    spark.range(0, 1000, numPartitions=4).selectExpr("id * 7 % 1000 AS v").write.parquet(path)
    expected = [v for f in sorted(glob.glob(f"{path}/*.parquet")) for v in pq.read_table(f)["v"].to_pylist()]
    got = {r.seq: r.v for r in with_stored_position(spark.read.parquet(path)).collect()}
    assert [got[i + 1] for i in range(len(expected))] == expected


def test_scale_settings_size_partitions_from_input():
    from hashflow.session import scale_settings
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // 4 // (256 * 1024 ** 2) + 1
    assert scale_settings(1024)["spark.sql.shuffle.partitions"] == "200"


def test_strict_decoding_flags_what_lenient_parsing_accepts(spark):
    # Payloads made up for the test: a text field holding an array, a nested tag,
    # a quoted NaN score, an array payload, and a clean payload.
    payloads = ['{"text":["a"],"hashtags":["x"]}', '{"hashtags":["x",{"a":1}]}', '{"viral_score":"NaN"}',
                '[{"hashtags":["y"]}]', '{"hashtags":["x"],"viral_score":0.5,"likes":3}']
    out = {r.offset: r for r in decode_posts(records(spark, payloads)).collect()}
    assert out[0].corrupt and out[0].text is None and out[0].hashtags == ["x"]
    assert out[1].corrupt and out[1].hashtags is None
    assert out[2].corrupt and out[2].viral_score is None
    assert out[3].corrupt
    assert not out[4].corrupt and out[4].viral_score == 0.5 and out[4].likes == 3
    lenient = {r.offset: r.corrupt for r in decode_posts(records(spark, payloads), strict=False).collect()}
    assert lenient == {0: False, 1: False, 2: False, 3: True, 4: False}
