"""Streams that run for good: bounded alert delivery and the entity registry. Their input is made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from kontor.operators.alerts import activation_windows, fan_out_alerts
from kontor.plans import alert_jobs, stream_jobs
from kontor.streaming.bounded_alerts import deliver_bounded
from kontor.streaming.registry import register_entities, registry_writer

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ALERTS, WINDOWS = "alert_id long, ts timestamp, msg string", "account_no string, window_start timestamp"
ENTITIES = "list_pos long, entity_type string, id int, name string"


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_state_stays_bounded_and_late_alerts_are_counted(spark, tmp_path):
    alerts, windows, kept = str(tmp_path / "alerts"), str(tmp_path / "windows"), []
    for hour in range(8):
        starts = [(f"a{i}", at(60 * hour + i)) for i in range(60)]
        raised = [(100 * hour + i, at(60 * hour + i, i), "m") for i in range(60)]
        if hour == 6:
            raised.append((999, at(60, 30), "five hours late"))
        if hour == 3:
            raised.append((998, at(150, 5), "half an hour late"))
        spark.createDataFrame(starts, WINDOWS).coalesce(1).write.mode("append").parquet(windows)
        spark.createDataFrame(raised, ALERTS).coalesce(1).write.mode("append").parquet(alerts)
        got = deliver_bounded(spark, spark.readStream.schema(ALERTS).parquet(alerts), spark.readStream.schema(WINDOWS).parquet(windows),
                              str(tmp_path / "out"), delay="2 hours")
        kept.append(spark.read.parquet(str(tmp_path / "out/progress")).agg(F.max_by("n_kept", "batch_id")).first()[0])
    all_windows = spark.read.parquet(windows).withColumn("window_end", F.col("window_start") + F.expr("interval 60 seconds"))
    expected = fan_out_alerts(spark.read.parquet(alerts).where("alert_id != 999"), all_windows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) and got.where("alert_id = 998").count() == 1
    assert spark.read.parquet(str(tmp_path / "out/progress")).agg(F.sum("n_late")).first()[0] == 1
    assert max(kept[4:]) <= max(kept[:4]) * 1.1


def test_bounded_delivery_over_the_log_equals_the_batch_job(spark, small_dir):
    got = stream_jobs.deliver_alerts_bounded(spark, small_dir)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, alert_jobs.fan_out_alerts(spark, small_dir).collect()))


@pytest.mark.parametrize("lifetime", [60, 7])
def test_windows_of_split_accounts(spark, odd_dir, lifetime):
    commands = spark.createDataFrame(
        [(c["account_no"], c["topic"], c["partition"], c["offset"], c["ts"].replace(tzinfo=dt.timezone.utc)) for c in brute.valid_commands(odd_dir)],
        "account_no string, topic string, partition int, offset long, ts timestamp")
    hot = [r[0] for r in commands.groupBy("account_no").count().orderBy(F.desc("count")).limit(5).collect()]
    split = activation_windows(commands.unionAll(commands), lifetime, hot=hot)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, activation_windows(commands, lifetime).collect()))


def test_registry_never_changes_an_id(spark, tmp_path):
    issued = spark.createDataFrame([("market", 1), ("market", 2), ("selection", -5)], "entity_type string, entity_id int")
    source, out, before = str(tmp_path / "entities"), str(tmp_path / "out"), {}
    lists = [[(5, "market", 1, "a"), (6, "market", 1, "a"), (7, "selection", 1, None), (8, "market", 1, None)],
             [(1, "market", 1, "a"), (2, "market", 2, "b"), (3, "selection", 1, None)], [(9, "market", 3, "c")]]
    for rows in lists:
        spark.createDataFrame(rows, ENTITIES).coalesce(1).write.mode("append").parquet(source)
        got = register_entities(spark, spark.readStream.schema(ENTITIES).parquet(source), issued, out)
        after = {(r["entity_type"], r["id"], r["name"]): r["entity_id"] for r in got.collect()}
        assert before.items() <= after.items()
        before = after
    registry_writer(out, issued)(spark.createDataFrame(lists[2], ENTITIES), 2)  # the last batch is repeated
    rows = register_entities(spark, spark.readStream.schema(ENTITIES).parquet(source), issued, out).collect()
    assert {(r["entity_type"], r["id"], r["name"]): r["entity_id"] for r in rows} == before and len(rows) == 5
    assert len({(r["entity_type"], r["entity_id"]) for r in rows} | {("market", 1), ("market", 2), ("selection", -5)}) == 8
    assert [(r["first_pos"], r["n_listed"]) for r in rows if (r["entity_type"], r["id"], r["name"]) == ("market", 1, "a")] == [(1, 3)]


def test_all_listed_entities_are_registered(spark, odd_dir):
    rows = stream_jobs.register_entities(spark, odd_dir).collect()
    listed = {(e["entity_type"], e["id"], e["name"]) for e in brute.table(odd_dir, "entities")}
    taken = {(r["entity_type"], r["entity_id"]) for r in brute.table(odd_dir, "issued_ids")}
    assert {(r["entity_type"], r["id"], r["name"]) for r in rows} == listed and len(rows) == len(listed)
    given = {(r["entity_type"], r["entity_id"]) for r in rows}
    assert len(given) == len(rows) and not given & taken
