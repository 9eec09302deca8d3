"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from kontor.plans import alert_jobs, desk_jobs, id_jobs, journal_jobs, ledger_jobs
from kontor.plans.oracles import oracle_queries

TABLES = ["command_records", "journal_events", "account_snapshots", "alerts", "entities", "id_requests",
          "issued_ids", "console_entries", "node_partitions"]
MODULES = [ledger_jobs, journal_jobs, id_jobs, alert_jobs, desk_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_equals_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(oracle_queries()[name])
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
    got_df = job(name)(spark, data_dir)
    assert got_df.columns == cols
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=sort_key)
    assert got == expected
