"""Account live windows maintained from a command stream.

Each micro-batch finds the windows of its own commands, opened with the latest
window that earlier batches left for their accounts. A command older than that
window's start belongs to no window. Every window that a batch touches is
written with its count so far, so the largest count per (account,
window_start) is the window's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.alerts import activation_windows
from kontor.operators.hot_accounts import hot_accounts
from kontor.streaming.state import StateTable

LIVE_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_commands", T.LongType()),
])


def write_windows(commands: DataFrame, batch_id: int, out: str,
                  lifetime_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """Write the windows that a batch of distinct commands touches; return them and those open before it.

    Windows go to ``out/updates/batch_id=<id>``, each account's latest one to
    the state table ``out/live``. ``commands`` is read several times.
    """
    live = StateTable(f"{out}/live", LIVE_SCHEMA)
    known = live.before(commands, batch_id)
    path = f"{out}/updates/batch_id={batch_id}"
    hot = hot_accounts(commands, "account_no")
    activation_windows(commands, lifetime_seconds, known, hot, commands.count()).write.mode("overwrite").parquet(path)
    touched = commands.sparkSession.read.parquet(path)
    live.write(touched.groupBy("account_no").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("n_commands", "window_start").alias("n_commands")), batch_id)
    return touched, known


def final_windows(updates: DataFrame) -> DataFrame:
    """The windows themselves: the largest count written for each (account, window_start)."""
    return updates.groupBy("account_no", "window_start").agg(
        F.max("window_end").alias("window_end"), F.max("n_commands").alias("n_commands"))
