"""Per micro-batch progress of streaming queries, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = ("query_name string, batch_id bigint, input_rows bigint, input_rows_per_second double, "
                   "processed_rows_per_second double, duration_ms bigint, trigger_ms bigint")


class ProgressLog(StreamingQueryListener):
    """Keeps one small row per completed micro-batch on the driver.

    Only progress metadata is kept (a few numbers per micro-batch), never data.
    """

    def __init__(self):
        self.rows: list[tuple] = []

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        durations = p.durationMs or {}
        self.rows.append((p.name, int(p.batchId), int(p.numInputRows),
                          float(p.inputRowsPerSecond or 0.0), float(p.processedRowsPerSecond or 0.0),
                          int(durations.get("triggerExecution", 0)), int(durations.get("addBatch", 0))))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def to_frame(self, spark: SparkSession, name: str | None = None) -> DataFrame:
        rows = [r for r in self.rows if name is None or r[0] == name]
        return spark.createDataFrame(rows, PROGRESS_SCHEMA)
