"""Shape of the physical plans: one parse, map-side partial counts, pruned scans, no Python."""

import re
import tempfile

import pytest

from hashflow.plans import leaderboards, records, tags


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flagship_parses_once_counts_partially_and_runs_no_python(spark, sf001):
    counts = leaderboards.hashtag_counts(spark, sf001)
    assert optimized_plan(counts).count("from_json(") == 1
    plan = executed_plan(counts)
    assert "partial_count(1)" in plan
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)


def test_scan_reads_only_the_needed_columns(spark, sf001):
    df = leaderboards.hashtag_counts(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<partition:int,offset:bigint,value:binary>" for s in schemas)


@pytest.mark.parametrize("job", [tags.tag_catalog, tags.user_top_tags, tags.engagement_by_tag,
                                 records.decode_post_messages, records.viral_posts_top_k,
                                 records.validate_post_domains])
def test_payload_jobs_parse_each_payload_once(spark, sf001, job):
    assert optimized_plan(job(spark, sf001)).count("from_json(") == 1


def test_filters_on_parsed_fields_stay_before_the_shuffle(spark, sf001):
    plan = optimized_plan(tags.tagged_post_filter(spark, sf001))
    aggregate = plan.index("Aggregate")
    assert plan.index("Filter", aggregate) > aggregate
    assert plan.count("from_json(") == 1
