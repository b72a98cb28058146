"""Incremental maintenance of hashtag totals from archived records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions.time import tick_floor
from hashflow.operators.counts import count_tags
from hashflow.operators.decode import topic_tag_occurrences
from hashflow.operators.totals import TagTotals
from hashflow.plans.common import messages
from hashflow.session import job_folder, materialize

BASE_CUTOFF = dt.datetime(2026, 3, 14, 9, 30, 0)
SPAN_SECONDS = 300


def upsert_tag_totals(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BASE_CUTOFF,
                      span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Build totals from records before ``cutoff``, then merge one increment per span.

    Occurrences are counted once, per span, in a single aggregation; each merge
    then touches only that span's per-tag counts. One merge is repeated to show
    that a re-run is skipped.
    """
    occ = topic_tag_occurrences(messages(spark, data_dir), keep=["timestamp"])
    before = F.col("timestamp") < F.lit(cutoff).cast("timestamp")
    span = F.when(before, F.lit(None).cast("timestamp")).otherwise(tick_floor("timestamp", span_seconds))
    per_span = materialize(count_tags(occ.withColumn("span", span), by=["span"]))
    spans = sorted(r.span for r in per_span.select("span").distinct().where("span is not null").collect())
    totals = TagTotals(spark, job_folder(spark, "tag-totals"))
    totals.merge("base", per_span.where(F.col("span").isNull()))
    for s in spans:
        totals.merge(s.isoformat(), per_span.where(F.col("span") == F.lit(s)))
    if spans:
        totals.merge(spans[-1].isoformat(), per_span.where(F.col("span") == F.lit(spans[-1])))
    return totals.current()
