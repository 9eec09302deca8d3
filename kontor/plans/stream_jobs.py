"""Streaming jobs over the command log.

Each job reads the log as a stream from the earliest record, runs with the
``availableNow`` trigger and keeps its progress in a checkpoint in the shared
work area; the returned DataFrame is the job's sink read back as a table.
Rerunning a job with the same checkpoint and sink resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kontor.functions.keys import utc_hour
from kontor.operators.audits import quarantine_reason
from kontor.plans.common import output_dir, table
from kontor.operators.alerts import WINDOW_SCHEMA, fan_out_alerts, write_deliveries
from kontor.operators.scan import dealt
from kontor.schemas import GET_BALANCE, JOURNAL_COLUMNS, JOURNAL_SCHEMA
from kontor.sources.log import CommandSource, read_command_partitions, read_command_stream
from kontor.sources.tables import read_if_present
from kontor.streaming import registry
from kontor.streaming.bounded_alerts import deliver_bounded
from kontor.streaming.ledger import (account_table, applicable_stream, command_stream, decoded_stream, event_table, ledger_writer,
                                     new_records)
from kontor.streaming.runner import (await_all, latest_version, read_batches, run_available, start_available)
from kontor.streaming.store import LedgerStore, store_writer
from kontor.streaming.windows import final_windows, write_windows

REC_KEY = ["topic", "partition", "offset"]


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream. The braces make it a pattern, which finds one file as well as a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def log_source(data_dir: str, name: str = "command_records", **options) -> CommandSource:
    """The landed command log table in ``data_dir`` as a stream source."""
    return CommandSource(path=stream_path(data_dir, name), options={k: str(v) for k, v in options.items()})


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_command_stream(spark, log_source(data_dir))


def _start_ledger(records: DataFrame, out: str, with_stale: bool = True) -> StreamingQuery:
    """Start the streaming ledger over a record stream (checkpoint in ``out/checkpoint``)."""
    return start_available(command_stream(records), f"{out}/checkpoint",
                           foreach_batch=ledger_writer(out, with_stale))


def _events(spark: SparkSession, out: str) -> DataFrame:
    return event_table(out).read(spark, JOURNAL_SCHEMA).select(*JOURNAL_COLUMNS)


def run_stream_ledger(spark: SparkSession, source: CommandSource, out: str) -> DataFrame:
    """The streaming ledger from ``source`` into ``out/events``."""
    await_all([_start_ledger(read_command_stream(spark, source), out)])
    return _events(spark, out)


def stream_ledger_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ledger run continuously over the log; state survives batches and restarts."""
    return run_stream_ledger(spark, log_source(data_dir), out or output_dir(spark, "stream_ledger"))


def run_publish_events(spark: SparkSession, source: CommandSource, out: str) -> DataFrame:
    """Publish every decided event (not stale ones) to ``out/events``, idempotently per batch."""
    await_all([_start_ledger(read_command_stream(spark, source), out, with_stale=False)])
    return _events(spark, out)


def publish_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return run_publish_events(spark, log_source(data_dir), out or output_dir(spark, "publish_events"))


def publication_progress(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How far each partition of the log is decided and published once the stream has caught up."""
    out = out or output_dir(spark, "publication_progress")
    run_publish_events(spark, log_source(data_dir), out)
    return event_table(out).progress(spark)


def _quarantine_stream(spark: SparkSession, source: CommandSource, out: str):
    """The quarantine split as (stream, foreachBatch function) for a record source."""
    decoded = decoded_stream(read_command_stream(spark, source))
    marked = decoded.withColumn("reason", quarantine_reason())

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, batch_id, f"{out}/seen")
        (fresh.where(F.col("reason").isNotNull())
         .select(*REC_KEY, F.col("ts").alias("timestamp"), "value", "reason").distinct()
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        (dealt(fresh.where(F.col("reason").isNull()).select("account_no", *REC_KEY, "ts", "command", "amount"), fresh.count(), *REC_KEY)
         .distinct().write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}"))

    return marked, write


def _quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine").select(*REC_KEY, "timestamp", "value", "reason")


def run_quarantine(spark: SparkSession, source: CommandSource, out: str) -> DataFrame:
    """Split a record stream: bad records to ``out/quarantine``, good ones to ``out/accepted``."""
    marked, write = _quarantine_stream(spark, source, out)
    run_available(marked, f"{out}/checkpoint", foreach_batch=write)
    return _quarantined(spark, out)


def streaming_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return run_quarantine(spark, log_source(data_dir), out or output_dir(spark, "streaming_quarantine"))


def consume_command_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Consume every partition: quarantine bad records, decide the rest and publish each event.

    The quarantine and the ledger are two queries over the same log, started
    together, each with its own checkpoint.
    """
    out = out or output_dir(spark, "consume_command_log")
    source = log_source(data_dir)
    marked, write = _quarantine_stream(spark, source, f"{out}/quarantine_job")
    await_all([
        start_available(marked, f"{out}/quarantine_job/checkpoint", foreach_batch=write),
        _start_ledger(read_command_stream(spark, source), f"{out}/ledger_job", with_stale=False),
    ])
    return _events(spark, f"{out}/ledger_job")


def streaming_dedupe_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) passes once, however late a copy arrives."""
    out = out or output_dir(spark, "streaming_dedupe_records")
    distinct = _records(spark, data_dir).dropDuplicates(REC_KEY).select(
        *REC_KEY, "key", "value", "timestamp")
    run_available(distinct, f"{out}/checkpoint", sink=f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(*REC_KEY, "key", "value", "timestamp")


def streaming_hourly_volume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Commands per UTC hour and command, kept current in a table; late records still count."""
    out = out or output_dir(spark, "streaming_hourly_volume")
    counts = applicable_stream(_records(spark, data_dir)).groupBy(
        utc_hour(F.col("ts")).alias("hour"), "command").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("command") != GET_BALANCE, F.col("amount")).otherwise(F.lit(0.0))).alias("amount_sum"))
    run_available(counts, f"{out}/checkpoint", mode="complete",
                  foreach_batch=lambda df, i: df.write.mode("overwrite").parquet(f"{out}/hourly/v={i}"))
    return latest_version(spark, f"{out}/hourly")


def streaming_partition_progress(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Record counts and offset ranges per topic partition, kept current as the log streams in.

    Each batch adds one row per partition: what it holds, and how many of its records no
    earlier batch held. A repeated batch replaces its own rows.
    """
    out = out or output_dir(spark, "streaming_partition_progress")
    place = ["topic", "partition"]

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(batch, batch_id, f"{out}/seen")
        held = batch.groupBy(*place).agg(
            F.count("*").alias("n_records"), F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_ts"))
        distinct = (dealt(fresh.select(*REC_KEY), fresh.count(), *REC_KEY).distinct()
                    .groupBy(*place).agg(F.count("*").alias("n_distinct")))
        held.join(distinct, place, "left").write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    run_available(_records(spark, data_dir).select(*REC_KEY, "timestamp"), f"{out}/checkpoint", foreach_batch=step)
    counts = read_batches(spark, f"{out}/counts", T.StructType.fromDDL(
        "topic string, partition int, n_records long, first_offset long, last_offset long, last_ts timestamp, n_distinct long"))
    return counts.groupBy(*place).agg(
        F.sum("n_records").alias("n_records"), F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("n_distinct"),
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.max("last_ts").alias("last_ts"))


def upsert_account_state(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The account state table that the streaming ledger merges each batch into, one row per account.

    A batch stores the new states of the accounts that it touched; a retried
    batch replaces its own rows, so reruns leave the same content.
    """
    out = out or output_dir(spark, "upsert_account_state")
    await_all([_start_ledger(_records(spark, data_dir), out)])
    return account_table(out).latest(spark).select(
        "account_no", "balance", "seq_no", "journal_seq", "last_offset", "last_partition", "n_declined")


def run_stream_windows(spark: SparkSession, source: CommandSource, out: str) -> DataFrame:
    """Live windows of the commands from ``source``, kept current in ``out``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        commands = new_records(batch, batch_id, f"{out}/seen")
        write_windows(commands, batch_id, out)

    run_available(command_stream(read_command_stream(spark, source)), f"{out}/checkpoint", foreach_batch=step)
    return final_windows(read_batches(spark, f"{out}/updates", WINDOW_SCHEMA))


def streaming_activation_windows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fixed 60-second live windows per account, maintained from the command stream."""
    out = out or output_dir(spark, "streaming_activation_windows")
    return run_stream_windows(spark, log_source(data_dir), out).select(
        "account_no", "window_start", "window_end", "n_commands")


def consume_assigned_partitions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ledger per consumer node over only the partitions assigned to it.

    The assignment table is configuration (a handful of rows), read on the
    driver as a Kafka ``assign`` option is; each node runs its own query and
    checkpoint, so progress is kept per node and partition. The node queries
    run at the same time, as separate consumers would.
    """
    assignment = table(spark, data_dir, "node_partitions").select("node", "topic", "partition").distinct()
    out = out or output_dir(spark, "consume_assigned_partitions")
    results = []
    by_node: dict[str, list[tuple[str, int]]] = {}
    for row in assignment.collect():
        by_node.setdefault(row["node"], []).append((row["topic"], row["partition"]))
    started, sinks = [], []
    for i, (node, pairs) in enumerate(sorted(by_node.items())):
        node_dir = f"{out}/node_{i}"
        assigned = F.lit(False)
        for topic, part in pairs:
            assigned = assigned | ((F.col("topic") == topic) & (F.col("partition") == part))
        stream = read_command_partitions(spark, log_source(data_dir), [p for _, p in pairs]).where(assigned)
        started.append(_start_ledger(stream, node_dir))
        sinks.append((node, node_dir))
    await_all(started)
    for node, node_dir in sinks:
        results.append(_events(spark, node_dir).select(F.lit(node).alias("node"), *JOURNAL_COLUMNS))
    if not results:
        schema = T.StructType([T.StructField("node", T.StringType())] + JOURNAL_SCHEMA.fields)
        return spark.createDataFrame([], schema)
    union = results[0]
    for r in results[1:]:
        union = union.unionByName(r)
    return union


ALERT_SCHEMA = T.StructType([T.StructField("alert_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                             T.StructField("msg", T.StringType())])


def _before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows written by earlier batches under ``path/batch_id=<n>``."""
    written = read_if_present(spark, path)
    if written is None:
        return spark.createDataFrame([], schema)
    return written.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def run_stream_fan_out(spark: SparkSession, alerts: DataFrame, commands: DataFrame, out: str,
                       lifetime_seconds: int = 60) -> DataFrame:
    """Deliver alerts to live accounts as alerts and commands stream in, in any relative order.

    Commands and alerts share one query. Each micro-batch delivers its new alerts to every window known so
    far and its new windows to every earlier alert, so each (alert, window)
    pair is delivered once, in the batch where the later of the two arrives.
    Alerts and windows are kept per batch id, and a retried batch rewrites
    only its own folders.
    """
    win_schema = T.StructType([f for f in WINDOW_SCHEMA.fields if f.name != "n_commands"])
    alert_cols = ALERT_SCHEMA.fieldNames()
    arrivals = commands.unionByName(alerts.select(*alert_cols), allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        batch = batch.persist()
        seen = _before(sess, f"{out}/windows", batch_id, win_schema)
        commands = new_records(batch.where(F.col("alert_id").isNull()), batch_id, f"{out}/seen")
        touched, known = write_windows(commands, batch_id, out, lifetime_seconds)
        new_windows = (touched.join(known, ["account_no", "window_start"], "left_anti")
                       .select(*win_schema.fieldNames()))
        new_alerts = batch.where(F.col("alert_id").isNotNull()).select(*alert_cols)
        new_windows.write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")
        new_alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        this_windows = sess.read.parquet(f"{out}/windows/batch_id={batch_id}")
        this_alerts = sess.read.parquet(f"{out}/alerts/batch_id={batch_id}")
        earlier_alerts = _before(sess, f"{out}/alerts", batch_id, ALERT_SCHEMA)
        found = (fan_out_alerts(this_alerts, seen.unionByName(this_windows), lifetime_seconds)
                 .unionByName(fan_out_alerts(earlier_alerts, this_windows, lifetime_seconds)))
        write_deliveries(found, f"{out}/deliveries/batch_id={batch_id}", "overwrite")
        batch.unpersist()

    run_available(arrivals, f"{out}/checkpoint", foreach_batch=step)
    schema = T.StructType([T.StructField("alert_id", T.LongType()), T.StructField("account_no", T.StringType()),
                           T.StructField("window_start", T.TimestampType()), T.StructField("ts", T.TimestampType()),
                           T.StructField("msg", T.StringType())])
    return read_batches(spark, f"{out}/deliveries", schema).select(*[f.name for f in schema.fields])


def streaming_fan_out_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alert deliveries computed as the alert and command streams arrive."""
    alerts = spark.readStream.schema(ALERT_SCHEMA).parquet(stream_path(data_dir, "alerts"))
    commands = command_stream(_records(spark, data_dir))
    return run_stream_fan_out(spark, alerts, commands, out or output_dir(spark, "streaming_fan_out_alerts"))


def run_deliver_bounded(spark: SparkSession, alerts: DataFrame, source: CommandSource, out: str, delay: str = "6 hours") -> DataFrame:
    """Live windows of the commands from ``source``, then alerts delivered to them with bounded state."""
    def step(batch: DataFrame, batch_id: int) -> None:
        commands = new_records(batch, batch_id, f"{out}/live/seen")
        touched, known = write_windows(commands, batch_id, f"{out}/live")
        opened = touched.join(known, ["account_no", "window_start"], "left_anti").select("account_no", "window_start")
        opened.write.mode("overwrite").parquet(f"{out}/opened/batch_id={batch_id}")

    run_available(command_stream(read_command_stream(spark, source)), f"{out}/live/checkpoint", foreach_batch=step)
    windows = spark.readStream.schema("account_no string, window_start timestamp").parquet(f"{out}/opened/batch_id=*")
    return deliver_bounded(spark, alerts, windows, out, delay)


def deliver_alerts_bounded(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alert deliveries that keep only windows and alerts which can still match; late ones are counted in ``progress``."""
    alerts = spark.readStream.schema(ALERT_SCHEMA).parquet(stream_path(data_dir, "alerts"))
    return run_deliver_bounded(spark, alerts, log_source(data_dir), out or output_dir(spark, "deliver_alerts_bounded"))


def register_entities(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every listed market and selection with an ID of its own, which it keeps however many are listed later."""
    entities = (spark.readStream.schema("list_pos long, entity_type string, id int, name string")
                .parquet(stream_path(data_dir, "entities")))
    return registry.register_entities(spark, entities, table(spark, data_dir, "issued_ids"), out or output_dir(spark, "register_entities"))


def run_ledger_store(spark: SparkSession, source: CommandSource, snapshots: DataFrame, journal: DataFrame, out: str) -> DataFrame:
    """Run the ledger over ``source`` on top of a stored journal; returns the journal that remains."""
    store = LedgerStore(out, snapshots, journal)
    run_available(command_stream(read_command_stream(spark, source)), f"{out}/checkpoint", foreach_batch=store_writer(store))
    return store.journal_before(store.accounts.batches(spark))


def maintain_ledger_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored ledger continued as a stream and pruned after every new snapshot; returns the remaining journal."""
    return run_ledger_store(spark, log_source(data_dir), table(spark, data_dir, "account_snapshots"),
                            table(spark, data_dir, "journal_events"), out or output_dir(spark, "maintain_ledger_store"))
