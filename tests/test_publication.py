"""Published batches: seen whole or not at all, and once."""

import pytest

from kontor.plans import stream_jobs
from kontor.schemas import JOURNAL_SCHEMA
from kontor.streaming.publication import Publication
from test_streaming import LEDGER_COLS, rows, source, split_log


def test_batches_are_seen_whole_and_once(spark, small_dir, tmp_path, monkeypatch):
    events = spark.createDataFrame([("t", 0, 5), ("t", 0, 7), ("t", 1, 2)], "topic string, partition int, offset long")
    out = Publication(f"{tmp_path}/events")
    assert out.read(spark, events.schema).count() == out.progress(spark).count() == 0
    out.publish(events.where("partition = 0"), 0)
    with monkeypatch.context() as failing:
        failing.setattr(Publication, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            out.publish(events.where("partition = 1"), 1)
    assert out.read(spark, events.schema).count() == 2  # the second batch is written but not finished
    for _ in range(2):
        out.publish(events.where("partition = 1"), 1)
    out.publish(events.where("false"), 2)
    assert sorted(map(tuple, out.read(spark, events.schema).collect())) == sorted(map(tuple, events.collect()))
    assert sorted(map(tuple, out.progress(spark).collect())) == [("t", 0, 1, 2, 5, 7), ("t", 1, 1, 1, 2, 2)]
    assert out.publish(events, 0).count() == 2  # a finished batch stays as it is


def test_a_stream_that_fails_after_publishing_goes_on(spark, small_dir, tmp_path, monkeypatch):
    log, whole, broken = split_log(small_dir, 3), f"{tmp_path}/whole", f"{tmp_path}/broken"
    expected = rows(stream_jobs.run_publish_events(spark, source(log), whole), LEDGER_COLS)
    from kontor.streaming.state import StateTable
    write = StateTable.write

    def fails_in_second_batch(table, changed, batch_id):
        if batch_id == 1:
            raise OSError("made up for the test")
        write(table, changed, batch_id)

    with monkeypatch.context() as failing:
        failing.setattr(StateTable, "write", fails_in_second_batch)
        with pytest.raises(Exception, match="made up for the test"):
            stream_jobs.run_publish_events(spark, source(log), broken)
    assert rows(stream_jobs.run_publish_events(spark, source(log), broken), LEDGER_COLS) == expected
    progress = stream_jobs.event_table(broken).progress(spark).collect()
    assert sum(r.n_events for r in progress) == len(expected) > 0
    assert stream_jobs.event_table(broken).read(spark, JOURNAL_SCHEMA).count() == len(expected)
