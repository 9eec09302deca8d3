"""Streaming jobs equal their batch forms for any split of the input and across restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from kontor.plans import alert_jobs, ledger_jobs
from kontor.plans.stream_jobs import (run_publish_events, run_quarantine, run_stream_ledger, run_stream_windows,
                                      stream_ledger_job, streaming_dedupe_records)
from kontor.sources.log import CommandSource
from kontor.streaming.ledger import applicable_stream
from kontor.sources.log import read_command_stream
from kontor.streaming.state import StateTable
from kontor.streaming.windows import LIVE_SCHEMA

KEY = ["partition", "offset"]


def split_log(src_dir: str, parts: int, by: str = "offset") -> str:
    """The command log of ``src_dir`` sorted by ``by``, cut between distinct values into ``parts`` files.

    Files get increasing modification times, so a file stream reads them in
    order, as a consumer reads a topic partition in offset order.
    """
    table = pq.read_table(f"{src_dir}/command_records.parquet").sort_by(
        [(by, "ascending"), ("offset", "ascending"), ("partition", "ascending")])
    offsets = table.column(by).to_pylist()
    out = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    cuts = [0]
    for i in range(1, parts):
        c = max(cuts[-1], i * len(offsets) // parts)
        while 0 < c < len(offsets) and offsets[c] == offsets[c - 1]:
            c += 1
        cuts.append(c)
    cuts.append(len(offsets))
    for i in range(parts):
        chunk = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        path = f"{out}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def source(path):
    return CommandSource(path=path, options={"maxFilesPerTrigger": "1"})


LEDGER_COLS = ["account_no", "partition", "offset", "event", "balance", "seq_no", "journal_seq"]


def test_stream_ledger_equals_batch_across_restart(spark, small_dir):
    log = split_log(small_dir, 4)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    batch = rows(ledger_jobs.apply_commands(spark, small_dir), LEDGER_COLS)
    # first run sees half the files, the restart resumes from the checkpoint with the rest
    half = tempfile.mkdtemp(prefix="half-", dir="/tmp")
    for name in sorted(os.listdir(log))[:2]:
        os.link(f"{log}/{name}", f"{half}/{name}")
    run_stream_ledger(spark, source(half), work)
    for name in sorted(os.listdir(log))[2:]:
        os.link(f"{log}/{name}", f"{half}/{name}")
    streamed = run_stream_ledger(spark, source(half), work)
    got = [r for r in rows(streamed, LEDGER_COLS) if r[3] != "stale"]
    assert got == batch


def test_publish_events_once_per_record(spark, small_dir):
    log = split_log(small_dir, 3)
    work = tempfile.mkdtemp(prefix="pub-", dir="/tmp")
    first = run_publish_events(spark, source(log), work)
    again = run_publish_events(spark, source(log), work)
    batch = rows(ledger_jobs.apply_commands(spark, small_dir), LEDGER_COLS)
    assert rows(again, LEDGER_COLS) == rows(first, LEDGER_COLS)
    assert rows(first, LEDGER_COLS) == batch


def test_stream_quarantine_equals_batch(spark, odd_dir):
    log = split_log(odd_dir, 3)
    work = tempfile.mkdtemp(prefix="quar-", dir="/tmp")
    streamed = run_quarantine(spark, source(log), work)
    batch = ledger_jobs.quarantine_bad_records(spark, odd_dir)
    assert rows(streamed, KEY + ["reason"]) == rows(batch, KEY + ["reason"])


def test_stream_windows_equal_batch(spark, small_dir):
    log = split_log(small_dir, 3, by="timestamp")
    streamed = run_stream_windows(spark, source(log), tempfile.mkdtemp(prefix="win-", dir="/tmp"))
    batch = alert_jobs.activation_windows(spark, small_dir)
    cols = ["account_no", "window_start", "window_end", "n_commands"]
    assert rows(streamed, cols) == rows(batch, cols)


def test_streaming_dedupe_passes_each_record_once(spark, odd_dir):
    got = streaming_dedupe_records(spark, odd_dir)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.count() == ledger_jobs.dedupe_command_records(spark, odd_dir).count()


def test_stream_fan_out_equals_batch(spark, small_dir):
    from kontor.plans.stream_jobs import ALERT_SCHEMA, run_stream_fan_out

    # live windows follow producer time, so the commands arrive in time order
    log = split_log(small_dir, 3, by="timestamp")
    alerts_dir = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    alerts = pq.read_table(f"{small_dir}/alerts.parquet")
    half = alerts.num_rows // 2
    for i, chunk in enumerate([alerts.slice(half), alerts.slice(0, half)]):
        path = f"{alerts_dir}/part-{i}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    alert_stream = spark.readStream.schema(ALERT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(alerts_dir)
    commands = applicable_stream(read_command_stream(spark, source(log)))
    got = run_stream_fan_out(spark, alert_stream, commands, tempfile.mkdtemp(prefix="fan-", dir="/tmp"))
    cols = ["alert_id", "account_no", "window_start", "ts"]
    assert rows(got, cols) == rows(alert_jobs.deliveries(spark, small_dir), cols)


def test_state_table_keeps_the_newest_row_of_each_account(spark, tmp_path):
    state = StateTable(str(tmp_path / "state"), LIVE_SCHEMA, buckets=2, merge_every=2)
    assert state.latest(spark).count() == 0
    expected = {}
    for batch, accounts in enumerate(["ab", "b", "", "c", "a", "d"]):
        touched = {a: batch + 1 for a in accounts}
        rows = spark.createDataFrame([(a, None, n) for a, n in touched.items()], LIVE_SCHEMA)
        before = {r.account_no: r.n_commands for r in state.before(rows, batch).collect()}
        assert before == {a: n for a, n in expected.items() if a in touched}
        state.write(rows, batch)
        state.write(rows, batch)  # a retried batch
        expected |= touched
        assert {r.account_no: r.n_commands for r in state.latest(spark).collect()} == expected


def test_copies_in_later_batches_need_no_state_store(spark, small_dir, monkeypatch):
    from kontor.plans.stream_jobs import streaming_partition_progress
    from kontor.streaming import ledger

    monkeypatch.setattr(ledger, "hot_accounts", lambda commands, key: [
        r[key] for r in commands.groupBy(key).count().orderBy("count").tail(1)])
    log = tempfile.mkdtemp(prefix="twice-", dir="/tmp")
    for i in range(2):
        pq.write_table(pq.read_table(f"{small_dir}/command_records.parquet"), f"{log}/part-{i}.parquet")
    work = tempfile.mkdtemp(prefix="copies-", dir="/tmp")
    got = rows(run_stream_ledger(spark, source(log), work), LEDGER_COLS)
    assert got == rows(ledger_jobs.apply_commands(spark, small_dir), LEDGER_COLS)
    assert not os.path.exists(f"{work}/checkpoint/state")
    out = tempfile.mkdtemp(prefix="progress-", dir="/tmp")
    assert streaming_partition_progress(spark, small_dir, out).count() > 0 and not os.path.exists(f"{out}/checkpoint/state")
