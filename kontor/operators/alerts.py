"""Account lifetimes and alert delivery.

A command to a dormant account makes it live for a fixed lifetime (60 s);
later commands inside that window do not extend it, and the first command at
or after its end opens the next one. Alerts go to every account live at the
alert's time. Windows are a keyed ordered scan per account, or per stretch
between silences for accounts that hold much of the log; delivery is an interval join made equi-joinable by
lifetime-wide time buckets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.keys import MICROS_PER_SECOND
from kontor.operators.scan import TASK_ROWS, keyed_ordered_scan, tasks_for

WINDOW_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_commands", T.LongType()),
])


def _window_fold(lifetime_us: int):
    def run(batches):
        nothing = object()
        account, start, n, floor, last_rec = nothing, None, 0, None, None
        out_acc, out_start, out_n = [], [], []
        for batch in batches:
            accs = batch.column("account_no").to_pylist()
            tss = batch.column("_us").to_pylist()
            offs = batch.column("offset").to_pylist()
            parts = batch.column("partition").to_pylist()
            topics = batch.column("topic").to_pylist()
            opened = batch.column("_opened").to_pylist()
            for i in range(batch.num_rows):
                if accs[i] != account:
                    if start is not None:
                        out_acc.append(account), out_start.append(start), out_n.append(n)
                    account, start, n, floor, last_rec = accs[i], None, 0, None, None
                if opened[i] < 0:
                    start, n, floor = tss[i], -opened[i], tss[i]
                    continue
                rec = (offs[i], parts[i], topics[i])
                if rec == last_rec:
                    continue
                last_rec = rec
                if floor is not None and tss[i] < floor:
                    continue
                if start is None or tss[i] >= start + lifetime_us:
                    if start is not None:
                        out_acc.append(account), out_start.append(start), out_n.append(n)
                    start, n = tss[i], 0
                n += 1
            if len(out_acc) >= 8192:
                yield _windows_batch(out_acc, out_start, out_n, lifetime_us)
                out_acc, out_start, out_n = [], [], []
        if start is not None:
            out_acc.append(account), out_start.append(start), out_n.append(n)
        if out_acc:
            yield _windows_batch(out_acc, out_start, out_n, lifetime_us)

    return run


def _windows_batch(accs, starts, ns, lifetime_us) -> pa.RecordBatch:
    start = pa.array(starts, pa.int64())
    end = pa.array([s + lifetime_us for s in starts], pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(accs, pa.string()), start.cast(pa.timestamp("us", tz="UTC")),
         end.cast(pa.timestamp("us", tz="UTC")), pa.array(ns, pa.int64())],
        names=[f.name for f in WINDOW_SCHEMA.fields])


def _by_stretch(commands: DataFrame, lifetime_us: int) -> DataFrame:
    """Commands with ``_stretch``: equal only for commands of an account without a silence between them.

    Time is cut into spells of one lifetime. After a spell without commands an account is dormant whatever
    came before, so each run of busy spells can be handled by another task. Runs are found among
    the busy spells alone, one row each.
    """
    spell = commands.withColumn("_spell", F.floor(F.col("_us") / lifetime_us))
    busy = spell.select("account_no", "_spell").distinct()
    nth = F.row_number().over(Window.partitionBy("account_no").orderBy("_spell"))
    return spell.join(busy.withColumn("_stretch", F.col("_spell") - nth), ["account_no", "_spell"]).drop("_spell")


def activation_windows(commands: DataFrame, lifetime_seconds: int = 60,
                       opening: DataFrame | None = None, hot: list[str] | None = None, rows: int = 0) -> DataFrame:
    """Fixed live windows per account: account_no, window_start, window_end, n_commands.

    Commands are taken per account in (ts, offset, partition) order; copies of a
    record count once. ``opening`` optionally gives accounts a latest window
    (``account_no, window_start, n_commands``) to go on from; commands before
    its start belong to no window.

    Accounts in ``hot`` are split at their silences, so that several tasks share them. Their
    windows are the same. ``rows`` is about how many commands there are; more than ``TASK_ROWS`` are dealt to tasks by their number.
    """
    lifetime = lifetime_seconds * MICROS_PER_SECOND
    order = ["_opened", "_us", "offset", "partition", "topic"]
    tasks = tasks_for(commands, rows) if rows > TASK_ROWS else None
    df = commands.select("account_no", "topic", "partition", "offset",
                         F.unix_micros("ts").alias("_us"), F.lit(0).cast("long").alias("_opened"))
    if opening is not None:  # a count below 0 marks an opening row and sorts it first
        df = df.unionByName(opening.select("account_no", F.unix_micros("window_start").alias("_us"),
                                           (-F.col("n_commands")).alias("_opened")), allowMissingColumns=True)
    if hot:
        chosen = F.coalesce(F.col("account_no").isin(hot), F.lit(False))
        busy = df.where(chosen)
        if opening is not None:
            opened = opening.where(chosen).select("account_no", F.unix_micros("window_start").alias("_floor"))
            busy = busy.join(F.broadcast(opened), "account_no", "left").where(
                F.col("_floor").isNull() | (F.col("_us") >= F.col("_floor"))).drop("_floor")
        split = keyed_ordered_scan(_by_stretch(busy, lifetime), ["account_no", "_stretch"], order,
                                   _window_fold(lifetime), WINDOW_SCHEMA, tasks)
        return split.unionAll(keyed_ordered_scan(df.where(~chosen), ["account_no"], order, _window_fold(lifetime), WINDOW_SCHEMA, tasks))
    return keyed_ordered_scan(df, ["account_no"], order, _window_fold(lifetime), WINDOW_SCHEMA, tasks)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` by bucket and ``order``. Spark drops sorts below a join, unless a column that the join reads depends on them."""
    return (df.repartition("_bucket").sortWithinPartitions("_bucket", *order)
            .withColumn("_place", F.monotonically_increasing_id()))


def fan_out_alerts(alerts: DataFrame, windows: DataFrame, lifetime_seconds: int = 60) -> DataFrame:
    """One delivery per alert and account window with window_start <= alert ts < window_end.

    Windows last at most one lifetime, so an alert only reaches those that
    start in its own lifetime-wide time bucket or the one before. The join is an
    equi-join on the bucket plus the interval condition, so it never pairs an
    alert with windows outside its own stretch of time. It is a merge join of alerts in order of
    time with windows in order of their start: all windows of one alert are listed one after another, and
    the next alert repeats most of that list. ``write_deliveries`` stores such repeats at almost no cost.
    """
    width = lifetime_seconds * MICROS_PER_SECOND
    w = windows.select("account_no", "window_start", "window_end", F.floor(F.unix_micros("window_start") / width).alias("_bucket"))
    at = F.floor(F.unix_micros("ts") / width)
    a = alerts.select("alert_id", "ts", "msg", F.explode(F.array(at - 1, at)).alias("_bucket"))
    a, w = _in_order(a, "ts", "alert_id"), _in_order(w, "window_start", "account_no")
    joined = a.hint("merge").join(w, (a._bucket == w._bucket) & (a._place >= 0) & (w._place >= 0)
                                  & (w.window_start <= a.ts) & (a.ts < w.window_end))
    return joined.select("alert_id", "account_no", "window_start", "ts", "msg")


def write_deliveries(deliveries: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write deliveries in the order in which ``fan_out_alerts`` lists them.

    Alerts raised shortly after each other reach much the same accounts. Stored as plain values, not as bit-packed numbers of a
    dictionary, the repeated stretches are found by the compression.
    """
    plain = {f"parquet.enable.dictionary#{c}": "false" for c in ("account_no", "window_start")}
    deliveries.write.mode(mode).options(compression="zstd", **plain).parquet(path)


def alert_delivery_counts(alerts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per alert, how many accounts received it (0 when none was live)."""
    counts = deliveries.groupBy("alert_id").agg(F.count("*").alias("n_recipients"))
    return (alerts.select("alert_id", "ts").join(counts, "alert_id", "left")
            .select("alert_id", "ts", F.coalesce("n_recipients", F.lit(0)).cast("long").alias("n_recipients")))


def dedupe_alerts(alerts: DataFrame, within_seconds: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """Alerts that are not re-posts, with how many re-posts each one absorbed.

    A re-post has the same non-empty message as an alert with a smaller id and
    a ts at most ``within_seconds`` away; it belongs to the smallest such id.
    The smallest matching id is a range-window minimum over the message's
    alerts ordered by time. Messages can be hot, so windows are split by
    ``bucket_seconds`` time buckets, each with a halo of ``within_seconds``
    from its neighbours; each alert keeps the result of its home bucket.
    """
    within = within_seconds * MICROS_PER_SECOND
    width = bucket_seconds * MICROS_PER_SECOND
    base = alerts.select("alert_id", "ts", "msg", F.unix_micros("ts").alias("_us"))
    text = base.where(F.col("msg").isNotNull() & (F.col("msg") != ""))
    home = F.floor(F.col("_us") / width)
    placed = text.withColumn("_home", home).withColumn(
        "_bucket", F.explode(F.array_distinct(F.array(
            F.floor((F.col("_us") - within) / width), home, F.floor((F.col("_us") + within) / width)))))
    w = Window.partitionBy("msg", "_bucket").orderBy("_us").rangeBetween(-within, within)
    matched = (placed.withColumn("_min", F.min("alert_id").over(w))
               .where(F.col("_bucket") == F.col("_home"))
               .select("alert_id", F.when(F.col("_min") < F.col("alert_id"), F.col("_min")).alias("_first")))
    reposts = matched.where(F.col("_first").isNotNull())
    absorbed = reposts.groupBy(F.col("_first").alias("alert_id")).agg(F.count("*").alias("n_reposts"))
    kept = base.join(reposts.select("alert_id"), "alert_id", "left_anti")
    return (kept.join(absorbed, "alert_id", "left")
            .select("alert_id", "ts", "msg", F.coalesce("n_reposts", F.lit(0)).cast("long").alias("n_reposts")))
