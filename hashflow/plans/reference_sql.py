"""DuckDB statements of what some jobs return, over the same tables as views.

Each ``.sql`` file in ``sql/`` computes one job's result from the tables
``posts``, ``post_messages``, ``group_offsets``, ``producer_runs`` and
``tag_pool``; tests run them with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Job name -> file computing the same rows.
JOB_SQL = {
    "tick_boundaries": "tick_boundaries.sql",
    "out_of_order_records": "late_records.sql",
    "partition_summary": "partition_summary.sql",
    "dedupe_redelivered_records": "redelivered_copies.sql",
    "consumer_lag_report": "consumer_lag.sql",
    "format_post_ids": "padded_post_ids.sql",
    "iso_time_labels": "creation_time_labels.sql",
    "compose_post_text": "composed_post_text.sql",
    "text_tag_consistency": "inconsistent_text_tags.sql",
    "hourly_created_tag_trends": "hourly_tag_use.sql",
    "corpus_usage_summary": "tag_usage_table.sql",
    "corpus_validation": "corpus_rule_breaks.sql",
}


def job_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, JOB_SQL[name]), encoding="utf-8") as f:
        return f.read()
