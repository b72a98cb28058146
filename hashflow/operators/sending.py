"""Sending a table of messages so that a stopped run can be taken up again.

The messages are stored first, in parts of consecutive send batches, so that a later run
sends the same ones. A ledger notes each part once it is sent. A part that was cut short is
not in the ledger and is sent again in full: every message arrives at least once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = "event string, part bigint"


class ResumableSend:
    def __init__(self, spark: SparkSession, path: str, parts: int = 20):
        self.spark, self.path, self.parts = spark, path, parts

    def _done(self) -> set[tuple[str, int]]:
        """The ledger's entries: one for the stored messages and one per part sent."""
        try:
            return {(r.event, r.part) for r in self.spark.read.schema(LEDGER_SCHEMA).json(os.path.join(self.path, "ledger")).collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()

    def _note(self, event: str, part: int) -> None:
        self.spark.createDataFrame([(event, part)], LEDGER_SCHEMA).coalesce(1).write.mode("append").json(os.path.join(self.path, "ledger"))

    def run(self, messages: DataFrame, send: Callable[[DataFrame], None], batch: str = "batch_no") -> DataFrame:
        """Pass every part that is not yet sent to ``send``; returns all stored messages.

        ``messages`` is read only by the first run on this path; later ones go on with what that stored.
        """
        place, done = os.path.join(self.path, "messages"), self._done()
        if ("stored", 0) not in done:
            batches = messages.agg(F.max(batch)).first()[0]
            part = F.floor(F.col(batch) * self.parts / F.lit((batches or 0) + 1)).cast("int")
            messages.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(place)
            self._note("stored", 0)
        stored = self.spark.read.schema(T.StructType([*messages.schema.fields, T.StructField("part", T.IntegerType())])).parquet(place)
        for part in range(self.parts):
            if ("sent", part) not in done:
                send(stored.where(F.col("part") == part).drop("part"))
                self._note("sent", part)
        return stored.drop("part")
