"""Laws that hold for any posts: counting, encoding and decoding."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashflow.operators.counts import count_tags
from hashflow.operators.decode import explode_tags, tag_records
from hashflow.schema import  RECORD_SCHEMA

text = st.one_of(st.none(), st.text(max_size=12))
tag = st.one_of(st.none(), st.text(max_size=6), st.sampled_from(["tech", "Tech", " tech ", "ｔｅｃｈ"]))
post = st.tuples(st.text(alphabet="0123456789", min_size=1, max_size=8), text, text, text,
                 st.one_of(st.none(), st.lists(tag, max_size=6)),
                 st.integers(-2**31, 2**31 - 1), st.integers(-2**31, 2**31 - 1))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(tag, max_size=8)), max_size=60))
def test_counts_sum_to_the_total_array_length(spark, arrays):
    records = spark.createDataFrame(
        [(i % 3, i, dt.datetime(2024, 1, 1), 0, "t", None,
          json.dumps({"hashtags": a}).encode()) for i, a in enumerate(arrays)], RECORD_SCHEMA)
    # Archive copies of every position must not change the counts.
    counts = count_tags(explode_tags(tag_records(records.unionByName(records))))
    total = counts.agg(F.sum("count")).first()[0] or 0
    assert total == sum(len(a) for a in arrays if a)
    expected = {}
    for a in arrays:
        for t in a or []:
            expected[t] = expected.get(t, 0) + 1
    assert {r.hashtag: r["count"] for r in counts.collect()} == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 2)), min_size=1, max_size=80),
       st.booleans())
def test_both_ranking_paths_match_a_plain_sort(spark, rows, grouped):
    import hashflow.operators.ranking as ranking
    # Distinct keys per group, with one null key in group 0.
    data = [(None if i == 0 else f"t{i:03d}", c, g if grouped else 0) for i, (c, g) in enumerate(rows)]
    data = [(k, c, 0 if k is None else g) for k, c, g in data]
    df = spark.createDataFrame(data, "hashtag string, count bigint, g int")
    by = ["g"] if grouped else []
    expected = {}
    for g in {r[2] for r in data}:
        members = sorted((r for r in data if r[2] == g), key=lambda r: (-r[1], r[0] is None, r[0] or ""))
        expected.update({(r[0], r[2]): i + 1 for i, r in enumerate(members)})
    small = {(r.hashtag, r.g): r["rank"] for r in ranking.rank_by_count(df, "hashtag", by=by).collect()}
    limit = ranking.SMALL_RANKING_ROWS
    ranking.SMALL_RANKING_ROWS = 0
    try:
        ranged = {(r.hashtag, r.g): r["rank"] for r in ranking.rank_by_count(df, "hashtag", by=by).collect()}
    finally:
        ranking.SMALL_RANKING_ROWS = limit
    assert small == expected == ranged
