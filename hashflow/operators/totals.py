"""A stored table of hashtag totals, merged increment by increment.

Each merge writes a new version of the table (old totals plus the increment's
counts, upserted by tag) and then appends the increment's id and version to a
ledger. The ledger is the commit log: the current table is the version named by
its last entry, and an increment already in the ledger is skipped, so re-running
a merge changes nothing. Versions are small (one row per tag).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

TOTALS_SCHEMA = "hashtag string, count bigint"
LEDGER_SCHEMA = "increment string, version bigint"


class TagTotals:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).json(os.path.join(self.path, "ledger"))

    def _entries(self) -> list[tuple[str, int]]:
        """The ledger's (increment, version) entries; one small row per merge."""
        try:
            return [(r.increment, r.version) for r in self._ledger().collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def current(self) -> DataFrame:
        """The committed totals: (hashtag, count)."""
        entries = self._entries()
        if not entries:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        version = max(v for _, v in entries)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(self.path, f"version={version}"))

    def merge(self, increment_id: str, counts: DataFrame) -> bool:
        """Upsert (hashtag, count) rows by tag; False when this increment was merged before."""
        entries = self._entries()
        if any(i == increment_id for i, _ in entries):
            return False
        version = 1 + max((v for _, v in entries), default=0)
        merged = (self.current().unionByName(counts.select("hashtag", F.col("count").cast("bigint")))
                  .groupBy("hashtag").agg(F.sum("count").alias("count")))
        merged.write.mode("overwrite").parquet(os.path.join(self.path, f"version={version}"))
        self.spark.createDataFrame([(increment_id, version)], LEDGER_SCHEMA) \
            .write.mode("append").json(os.path.join(self.path, "ledger"))
        return True
