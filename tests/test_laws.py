"""Jobs whose output is not fixed row for row: approximate answers, generators and files."""

import collections
import math

from pyspark.sql import functions as F

import brute
from compare import as_multiset
from hashflow.operators.itemsets import frequent_sets
from hashflow.plans import corpus, synth, tags

N = 1_000_000


def test_approx_top_tags_within_bounds(spark, sf001):
    exact = collections.Counter({t: c for t, c in brute.hashtag_counts(sf001) if t is not None})
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = tags.approx_top_tags(spark, sf001).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r["count"] - exact[r.hashtag]) <= 0.001 * total
    names = {r.hashtag for r in got}
    assert all(t in names for t, c in exact.items() if c > c10 + 0.001 * total)
    assert not any(exact[t] < c10 - 0.001 * total for t in names)
    assert [r["rank"] for r in sorted(got, key=lambda r: (-r["count"], r.hashtag))] == list(range(1, len(got) + 1))


def test_approx_user_reach_within_error(spark, sf001):
    exact = {t: n for t, n in brute.tag_user_reach(sf001) if t is not None and n > 0}
    got = {r.hashtag: r.users for r in tags.approx_tag_user_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        if n < 100:
            assert got[t] == n
        else:
            assert abs(got[t] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    scores = collections.defaultdict(list)
    for _, obj, _, t in brute.occurrences(sf001):
        v = brute.clean(brute.field(obj, "viral_score"))
        if t is not None and v is not None:
            scores[t].append(v)
    got = {r.hashtag: r for r in tags.approx_engagement_quantiles(spark, sf001).collect()}
    assert set(got) == set(scores)
    for t, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= slack for p in positions)


def test_frequent_sets_are_closed_under_subsets(spark, sf001):
    got = {tuple(r.tags): r.support for r in tags.frequent_tag_sets(spark, sf001).collect()}
    for s, sup in got.items():
        for i in range(len(s)):
            sub = s[:i] + s[i + 1:]
            if sub:
                assert sub in got and got[sub] >= sup


def test_frequent_sets_of_few_records(spark):
    records = spark.createDataFrame([(["b", "a"],), (["a"],), (["a", "b", "c"],), (["a"],)], "tags array<string>")
    got = {(tuple(r.tags), r.size, r.support) for r in frequent_sets(records, 0.5).collect()}
    assert got == {(("a",), 1, 4), (("b",), 1, 2), (("a", "b"), 2, 2)}
    assert frequent_sets(records.where("false")).count() == 0


def test_sampled_tags_follow_the_laws(spark, sf001):
    df = synth.sample_post_tags(spark, sf001, N)
    sizes = dict(df.groupBy(F.size("hashtags").alias("k")).count().collect())
    assert set(sizes) == {1, 2, 3, 4}
    assert all(abs(c / N - 0.25) <= 0.005 for c in sizes.values())
    shares = dict(df.select(F.explode("hashtags").alias("t")).groupBy("t").count().collect())
    total = sum(shares.values())
    assert len(shares) == 10 and all(abs(c / total - 0.1) <= 0.005 for c in shares.values())
    assert df.where(F.size(F.array_distinct("hashtags")) != F.size("hashtags")).count() == 0
    def fingerprint(frame):
        return frame.agg(F.sum(F.xxhash64("seq", "hashtags") % 1_000_003)).first()[0]
    assert fingerprint(synth.sample_post_tags(spark, sf001, N).repartition(13)) == fingerprint(df)
    other = synth.sample_post_tags(spark, sf001, 2000, seed=7).collect()
    assert as_multiset(other) != as_multiset(synth.sample_post_tags(spark, sf001, 2000).collect())


def test_drawn_fields_are_uniform(spark, sf001):
    df = synth.draw_post_fields(spark, sf001, N)
    likes = dict(df.groupBy("likes").count().collect())
    assert set(likes) == set(range(501)) and all(abs(c * 501 / N - 1) <= 0.2 for c in likes.values())
    rts = dict(df.groupBy("retweets").count().collect())
    assert set(rts) == set(range(101)) and all(abs(c * 101 / N - 1) <= 0.2 for c in rts.values())
    days = dict(df.groupBy(F.to_date("created_at").alias("d")).count().collect())
    assert len(days) == 30 and all(abs(c / N - 1 / 30) <= 0.003 for c in days.values())
    assert df.where("username is null or username = ''").count() == 0


def test_generated_corpus_keeps_the_domains(spark, sf001):
    df = synth.generate_post_corpus(spark, sf001, 200_000)
    assert df.count() == 200_000 and df.select("id").distinct().count() == 200_000
    bad = df.where(~F.col("id").rlike("^[0-9]{6,}$") | (F.size("hashtags") < 1) | (F.size("hashtags") > 4)
                   | ~F.col("likes").between(0, 500) | ~F.col("retweets").between(0, 100)
                   | ~F.col("created_at").rlike(r"^2024-0[12]-[0-9]{2}T[0-9:]{8}\.[0-9]{6}$")
                   | (F.col("text") != F.concat(F.regexp_extract("text", r"^([^#]+\.) ", 1), F.lit(" "),
                                                F.array_join(F.transform("hashtags", lambda t: F.concat(F.lit("#"), t)), " "))))
    assert bad.count() == 0
    assert df.where("id = '000001'").count() == 1


def test_corpus_round_trip_keeps_every_row(spark, odd):
    original = brute.corpus(odd)
    back = corpus.corpus_round_trip(spark, odd).collect()
    cols = ["id", "text", "username", "created_at", "hashtags", "likes", "retweets"]
    assert as_multiset(back) == as_multiset([tuple(r[c] for c in cols) for r in original])


def test_corpus_dedupe_is_idempotent(spark, odd):
    cleaned = corpus.corpus_dedupe(spark, odd)
    rows = cleaned.collect()
    assert len(rows) == len({r["id"] for r in brute.corpus(odd)})
    from hashflow.plans.corpus import dedupe_corpus
    from hashflow.session import job_folder
    assert dedupe_corpus(cleaned, job_folder(spark, "again")) == 0


def test_encoded_corpus_parses_back(spark, odd):
    import json
    rows = corpus.encode_posts_json(spark, odd).collect()
    stored = brute.corpus(odd)
    assert len(rows) == len(stored)
    by_seq = {r.seq: json.loads(bytes(r.value).decode("utf-8")) for r in rows}
    for i, r in enumerate(stored):
        assert by_seq[i + 1] == r


def test_file_summary_counts_rows_and_bytes(spark, sf001):
    import os
    r = corpus.corpus_file_summary(spark, sf001).first()
    assert r.posts == len(brute.corpus(sf001))
    assert r.size_mib == os.path.getsize(os.path.join(sf001, "posts.parquet")) / 1048576


def test_read_positions_follow_file_and_line_order(spark, odd):
    import glob
    import json
    import tempfile

    from hashflow.sources.corpus import read_posts, with_read_position, write_posts, write_posts_json_arrays
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.read.parquet(f"{odd}/posts.parquet").repartition(3)
    write_posts(stored, f"{folder}/lines")
    write_posts_json_arrays(stored, f"{folder}/arrays")
    expected_lines = [json.loads(line)["id"] for f in sorted(glob.glob(f"{folder}/lines/*.json"))
                      for line in open(f, encoding="utf-8") if line.strip()]
    expected_arrays = [o["id"] for f in sorted(glob.glob(f"{folder}/arrays/*.txt"))
                       for o in json.load(open(f, encoding="utf-8"))]
    for path, as_array, expected in ((f"{folder}/lines", False, expected_lines),
                                     (f"{folder}/arrays", True, expected_arrays)):
        got = {r.seq: r.id for r in with_read_position(read_posts(spark, path, as_array)).collect()}
        assert [got[i + 1] for i in range(len(expected))] == expected


def test_publishing_job_writes_its_messages_and_reports(spark, sf001, capsys):
    import json
    from pathlib import Path

    from hashflow.plans.corpus import publish_corpus_to_topic
    rows = {r.seq: r for r in publish_corpus_to_topic(spark, sf001, report_every=0.05).collect()}
    said = capsys.readouterr().out
    assert f"sent {len(rows)} messages" in said and "PROGRESS" in said
    folders = Path(spark.conf.get("spark.checkpoint.dir"), "hashflow").glob("messages-*")
    written = spark.read.parquet(str(max(folders, key=lambda f: f.stat().st_mtime))).select("seq", "value").collect()
    assert len(written) == len(rows) == len(brute.corpus(sf001))
    for r in written:
        msg = json.loads(bytes(r.value).decode("utf-8"))
        assert all(msg[k] == rows[r.seq][k] for k in ("id", "total_likes", "total_retweets", "batch_id"))


def test_publish_sends_every_row_in_order(spark, odd):
    import json
    import tempfile

    from hashflow.plans.corpus import publish_corpus
    from hashflow.sources.corpus import write_posts
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_posts(spark.read.parquet(f"{odd}/posts.parquet").coalesce(1), f"{folder}/corpus")
    sent = []
    publish_corpus(spark, f"{folder}/corpus", sink=lambda df: sent.extend(df.collect()), batch_size=1000)
    stored = brute.corpus(odd)
    assert len(sent) == len(stored)
    by_seq = {r.seq: json.loads(bytes(r.value).decode("utf-8")) for r in sent}
    for i, row in enumerate(stored):
        msg = by_seq[i + 1]
        assert {k: msg[k] for k in row} == row
        assert msg["total_likes"] == row["likes"] + (i % 1000) % 100
        assert msg["batch_id"].endswith(f"-{i % 1000}")
