"""Jobs compared with their DuckDB statements on real and odd rows."""

import duckdb
import pytest

from compare import assert_same
from hashflow.plans import corpus, records
from hashflow.plans.reference_sql import JOB_SQL, job_sql

JOBS = {
    "tick_boundaries": records.tick_boundaries,
    "out_of_order_records": records.out_of_order_records,
    "partition_summary": records.partition_summary,
    "dedupe_redelivered_records": records.dedupe_redelivered_records,
    "consumer_lag_report": records.consumer_lag_report,
    "format_post_ids": corpus.format_post_ids,
    "iso_time_labels": corpus.iso_time_labels,
    "compose_post_text": corpus.compose_post_text,
    "text_tag_consistency": corpus.text_tag_consistency,
    "hourly_created_tag_trends": corpus.hourly_created_tag_trends,
    "corpus_usage_summary": corpus.corpus_usage_summary,
    "corpus_validation": corpus.corpus_validation,
}
TABLES = ["posts", "post_messages", "group_offsets", "producer_runs", "tag_pool"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_every_statement_has_a_job():
    assert set(JOB_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_its_statement(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, data_dir).collect(), duck_rows(data_dir, job_sql(name)), f"{name} on {which}")
