"""Posts left over by an interrupted publishing run are sent, also if that run is interrupted in turn."""

import json

import pytest

import brute
from compare import assert_same
from hashflow.plans import corpus, leaderboards


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_missing_posts_are_sent(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = corpus.finish_interrupted_publish(spark, data_dir, batch_size=7).collect()
    expected = brute.finish_interrupted_publish(data_dir, 7)
    assert_same([r[:-1] for r in rows], [e for e, _ in expected])
    assert {r.id: json.loads(r.value) for r in rows} == {m["id"]: m for _, m in expected}


def test_a_stopped_run_is_taken_up_again(spark, sf001, tmp_path):
    calls = []

    def sink(part, broken=True):
        values = [r.value for r in part.select("value").collect()]
        if broken and len(calls) == 5:
            raise ConnectionError("the broker went away")
        calls.append(values)

    with pytest.raises(ConnectionError):
        corpus.finish_interrupted_publish(spark, sf001, 10, str(tmp_path), sink)
    assert len(calls) == 5
    corpus.finish_interrupted_publish(spark, sf001, 10, str(tmp_path), lambda part: sink(part, broken=False))
    sent = sorted(json.loads(v)["id"] for values in calls for v in values)
    assert sent == sorted(m["id"] for _, m in brute.finish_interrupted_publish(sf001, 10))


def test_leaderboard_of_any_moment(spark, sf001):
    intervals = leaderboards.leaderboard_intervals(spark, sf001)
    history = brute.leaderboard_history(sf001)
    ticks = sorted({r[0] for r in history})
    for moment in (ticks[0], ticks[len(ticks) // 2], ticks[-1]):
        assert_same(leaderboards.leaderboard_at(intervals, moment).collect(), [r[1:] for r in history if r[0] == moment])
