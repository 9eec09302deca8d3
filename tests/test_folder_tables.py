"""Tables stored as folders of files, runs that continue, and text that ends in a line break."""

from pyspark.sql import functions as F

from kontor.operators.validate import option_command
from kontor.plans import journal_jobs, stream_jobs


def rows(df):
    return sorted(map(str, df.collect()))


def folder_copy(spark, source, target, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_read_a_folder_of_files_like_one_file(spark, small_dir, tmp_path):
    copy = folder_copy(spark, small_dir, tmp_path / "in", "command_records", "alerts")
    for job in (stream_jobs.streaming_partition_progress, stream_jobs.streaming_fan_out_alerts):
        assert rows(job(spark, copy)) == rows(job(spark, small_dir)) != []


def test_a_second_run_on_the_same_folder_adds_nothing(spark, small_dir, tmp_path):
    first = rows(stream_jobs.consume_command_log(spark, small_dir, str(tmp_path / "out")))
    assert first and rows(stream_jobs.consume_command_log(spark, small_dir, str(tmp_path / "out"))) == first
    store = str(tmp_path / "journal")
    assert journal_jobs.append_journal(spark, small_dir, store).count() > 0
    assert journal_jobs.append_journal(spark, small_dir, store).count() == 0


def test_options_that_end_in_a_line_break_are_rejected(spark):
    typed = spark.createDataFrame([(o,) for o in ("1", "1\n", "2\r", "1\u0085", "3\u2028")], "option string")
    assert [r[0] for r in typed.select(option_command(F.col("option"))).collect()][1:] == [None] * 4
