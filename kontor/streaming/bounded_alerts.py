"""Alert delivery for streams that never end: windows and alerts are forgotten once nothing can match them any more.

The interval join of alerts and live windows runs on event time. Spark keeps both sides in its state store and
removes what the watermark has passed, so the state depends on the traffic of the last hours, not on how long the streams
have run. What arrives later than ``delay`` behind the newest row of its stream is not delivered but counted.
``streaming_fan_out_alerts`` is the other choice: it accepts any delay and keeps everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.functions.keys import MICROS_PER_SECOND
from kontor.streaming.runner import await_all, start_available

PROGRESS = "query string, batch_id long, n_read long, n_late long, n_kept long"


def bounded_deliveries(alerts: DataFrame, windows: DataFrame, delay: str, lifetime_seconds: int = 60) -> DataFrame:
    """Stream of (alert_id, account_no, window_start, ts, msg): each alert with the windows that are live at its time.

    ``windows`` is a stream of (account_no, window_start). One that comes twice, because the batch
    that wrote it was repeated, counts once. Both sides meet on lifetime-wide time buckets.
    """
    width = lifetime_seconds * MICROS_PER_SECOND
    live = (windows.select("account_no", "window_start").withWatermark("window_start", delay)
            .dropDuplicatesWithinWatermark(["account_no", "window_start"]))
    start = F.floor(F.unix_micros("window_start") / width)
    live = live.withColumn("_bucket", F.explode(F.array(start, start + 1)))
    raised = (alerts.select("alert_id", "ts", "msg").withWatermark("ts", delay)
              .withColumn("_at", F.floor(F.unix_micros("ts") / width)))
    lasts = F.expr(f"interval {lifetime_seconds} seconds")
    joined = raised.join(live, (F.col("_at") == F.col("_bucket")) & (F.col("ts") >= F.col("window_start"))
                         & (F.col("ts") < F.col("window_start") + lasts))
    return joined.select("alert_id", "account_no", "window_start", "ts", "msg")


def batch_progress(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Per batch of a finished run: rows read, rows that came too late, and rows kept in state afterwards."""
    rows = []
    for p in query.recentProgress:
        states = p.stateOperators
        rows.append((str(query.id), p.batchId, p.numInputRows, sum(s.numRowsDroppedByWatermark for s in states),
                     sum(s.numRowsTotal for s in states)))
    return spark.createDataFrame(rows, PROGRESS)


def deliver_bounded(spark: SparkSession, alerts: DataFrame, windows: DataFrame, out: str, delay: str = "6 hours",
                    lifetime_seconds: int = 60) -> DataFrame:
    """Run the delivery over what both streams hold now; deliveries go to ``out/deliveries``, counts to ``out/progress``."""
    query = start_available(bounded_deliveries(alerts, windows, delay, lifetime_seconds), f"{out}/checkpoint",
                            sink=f"{out}/deliveries")
    await_all([query])
    batch_progress(spark, query).write.mode("append").parquet(f"{out}/progress")
    return spark.read.schema("alert_id long, account_no string, window_start timestamp, ts timestamp, msg string").parquet(
        f"{out}/deliveries")
