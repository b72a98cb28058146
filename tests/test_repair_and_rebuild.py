"""Repaired posts, rebuilt topics and stored summaries, on rows made up for these tests."""

import datetime as dt
import math

import brute
from hashflow.operators.rebuild import first_deliveries, prior_count, translate_offsets
from hashflow.operators.repair import repair_posts
from hashflow.schema import POST_SCHEMA
from hashflow.sources.corpus import replace_posts


def test_posts_are_repaired_or_say_what_is_missing(spark):
    rows = [
        ("1", "Hi #a", "u", "2024/02/29 10:00:00", [" Ｔech ", "tech", None, ""], 1, 2),
        ("2", "Hi #A #ａ\u3000#b x#c", "u", "2024-02-01T10:00:00.5", [None], 1, 2),
        ("3", "Hi", "", "2023-02-29T10:00:00", None, None, None),
        ("4", None, None, None, [], 0, 0),
        ("5", "# #", "u", "2024-02-01T10:00:00.1234567", ["x"], 0, 0),
    ]
    got = {r.id: r for r in repair_posts(spark.createDataFrame(rows + rows[:2], POST_SCHEMA)).collect()}
    assert len(got) == 5
    assert (got["1"].created_at, got["1"].hashtags, got["1"].missing) == ("2024-02-29T10:00:00.000000", ["tech"], [])
    assert (got["2"].created_at, got["2"].hashtags) == ("2024-02-01T10:00:00.500000", ["a", "b"])
    assert got["3"].missing == ["username", "created_at", "hashtags"]
    assert got["4"].missing == ["text", "username", "created_at", "hashtags"]
    assert got["5"].missing == ["created_at"]


def test_a_new_version_replaces_the_stored_posts(spark, tmp_path):
    def save(ids):
        df = spark.createDataFrame([(i, "complete") for i in ids], "id string, state string")
        return sorted(r.id for r in replace_posts(df, str(tmp_path / "posts"), "state").collect())

    assert save(["1", "2"]) == ["1", "2"]
    assert save(["3"]) == ["3"]
    assert save([]) == []


def test_counts_before_a_row_do_not_depend_on_blocks(spark):
    df = spark.createDataFrame([(g, o) for g in (0, 1) for o in range(0, 60, 3 + g)], "g int, o bigint")
    for block in (1, 7, 1000):
        rows = prior_count(df, "g", "o", "n", block=block).collect()
        assert all(r.n == r.o // (3 + r.g) for r in rows) and len(rows) == df.count()


def test_groups_go_on_where_they_stopped(spark):
    at = dt.datetime(2024, 2, 1)
    # Offsets 0 to 5 hold posts a b a c - b; only 0, 1 and 3 stay.
    sent = spark.createDataFrame([(i, "t", 0, o, at + dt.timedelta(seconds=o)) for o, i in enumerate(["a", "b", "a", "c", None, "b"])],
                                 "id string, topic string, partition int, offset bigint, timestamp timestamp")
    commits = spark.createDataFrame([("t", 0, o) for o in range(8)] + [("other", 0, 5), ("t", 1, 5)],
                                    "topic string, partition int, committed_offset bigint")
    got = {(r.topic, r.partition, r.committed_offset): r.new_offset
           for r in translate_offsets(commits, first_deliveries(sent.union(sent))).collect()}
    assert [got["t", 0, o] for o in range(8)] == [0, 1, 2, 2, 3, 3, 3, 3]
    assert got["other", 0, 5] == got["t", 1, 5] == 0


def near_median(value, scores):
    scores = sorted(s for s in scores if s is not None)
    if not scores:
        return value is None
    want = math.ceil(0.5 * len(scores))
    return any(abs(i - want) <= max(1, 0.01 * len(scores)) for i, s in enumerate(scores, 1) if s == value)
