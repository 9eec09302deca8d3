"""The command-line runner writes a job's result as parquet."""

import tempfile

import pyarrow.parquet as pq
import pytest

from kontor.__main__ import find_job, main


def test_runner_writes_job_output(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/summary"
    main(["account_balance_summary", small_dir, out, "--master", "local[2]", "--partitions", "4"])
    table = pq.read_table(out)
    assert table.num_rows > 0 and "declined_amount" in table.column_names


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    assert find_job("stream_ledger").__name__ == "stream_ledger_job"
