"""How streams keep a batch at hand while several steps read it. The records are made up for these tests."""

from kontor.streaming.ledger import new_records
from kontor.streaming.runner import BATCH_BYTES, UNLIMITED, run_available

RECORD = "topic string, partition int, offset long, amount double"


def test_batches_take_no_memory_and_lose_only_earlier_records(spark, tmp_path):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    first, new = [("t", 0, 1, 1.0), ("t", 0, 2, None), ("t", 0, 2, None)], [("t", 0, 3, 3.0), ("t", 0, 3, 3.0), ("t", 1, 1, 4.0)]
    path = str(tmp_path / "seen")
    held = new_records(spark.createDataFrame(first, RECORD), 0, path)
    assert sorted(map(repr, map(tuple, held.collect()))) == sorted(map(repr, first))
    for _ in range(2):  # the second batch is repeated
        held = new_records(spark.createDataFrame(first[1:] + new, RECORD), 1, path)
        assert sorted(map(repr, map(tuple, held.collect()))) == sorted(map(repr, new))
    assert new_records(spark.createDataFrame([], RECORD), 2, path).count() == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_streams_cut_arrow_batches_by_rows_and_leave_the_session_alone(spark, tmp_path):
    before, seen = spark.conf.get(BATCH_BYTES), []
    spark.createDataFrame([("t", 0, 1, 1.0)], RECORD).write.parquet(str(tmp_path / "log"))
    run_available(spark.readStream.schema(RECORD).parquet(str(tmp_path / "log")), str(tmp_path / "checkpoint"),
                  foreach_batch=lambda df, i: seen.append(df.sparkSession.conf.get(BATCH_BYTES)))
    assert seen == [UNLIMITED] and spark.conf.get(BATCH_BYTES) == before != UNLIMITED
