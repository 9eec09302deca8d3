"""Desk-entry validation, live windows, alert delivery and re-post removal."""

import datetime as dt

import brute

from kontor.operators.alerts import activation_windows, dedupe_alerts, fan_out_alerts
from kontor.operators.validate import validate_commands

T0 = dt.datetime(2026, 3, 2)

# made-up desk entries: (account, option, amount, expected reason, expected amount)
ENTRIES = [
    ("acc-1", "1", "10", None, 10.0),
    ("acc-1", "2", " 7.25 ", None, 7.25),
    ("acc-1", "3", "abc", None, None),
    ("", "1", "5", "no_account", None),
    (None, "1", "5", "no_account", None),
    ("  ", "1", "5", None, 5.0),
    ("acc-1", "4", "5", "bad_option", None),
    ("acc-1", "0", "5", "bad_option", None),
    ("acc-1", "two", "5", "bad_option", None),
    ("acc-1", " 2", "5", "bad_option", None),
    ("acc-1", "1.0", "5", "bad_option", None),
    ("acc-1", "٢", "5", None, 5.0),
    ("acc-1", "+01", "5", None, 5.0),
    ("acc-1", "-1", "5", "bad_option", None),
    ("acc-1", None, "5", "bad_option", None),
    ("acc-1", "1", "abc", "bad_amount", None),
    ("acc-1", "1", "12,50", "bad_amount", None),
    ("acc-1", "1", "1e3", None, 1000.0),
    ("acc-1", "1", "-5", None, -5.0),
    ("acc-1", "1", "NaN", "bad_amount", None),
    ("acc-1", "1", "Infinity", "bad_amount", None),
    ("acc-1", "1", "0x10", "bad_amount", None),
    ("acc-1", "1", "0x1p4", None, 16.0),
    ("acc-1", "1", "５", "bad_amount", None),
    ("acc-1", "1", "5d", None, 5.0),
    ("acc-1", "1", "1e400", "bad_amount", None),
    ("acc-1", "1", "1" * 50, None, float("1" * 50)),
    ("acc-1", "1", "", "bad_amount", None),
    ("acc-1", "2", None, "bad_amount", None),
]


def test_validation_table(spark):
    rows = [(i, a, o, m) for i, (a, o, m, _, _) in enumerate(ENTRIES)]
    df = spark.createDataFrame(rows, "entry_id long, account_no string, option string, amount string")
    got = {r.entry_id: r for r in validate_commands(df).collect()}
    for i, (acc, _, _, reason, amount) in enumerate(ENTRIES):
        r = got[i]
        assert r.reject_reason == reason, ENTRIES[i]
        assert r.amount == amount, ENTRIES[i]
        assert r.account_no == acc
        assert (r.command is None) == (reason is not None)


def _cmds(spark, rows):
    data = [(acc, "t", 0, off, T0 + dt.timedelta(seconds=sec), "deposit", 1.0) for acc, off, sec in rows]
    return spark.createDataFrame(data, "account_no string, topic string, partition int, offset long, "
                                       "ts timestamp, command string, amount double")


def test_windows_and_delivery_edges(spark):
    cmds = _cmds(spark, [("a", 1, 0), ("a", 2, 50), ("a", 3, 70)])
    windows = activation_windows(cmds)
    got = sorted((r.window_start, r.window_end, r.n_commands) for r in windows.collect())
    assert got == [(T0, T0 + dt.timedelta(seconds=60), 2),
                   (T0 + dt.timedelta(seconds=70), T0 + dt.timedelta(seconds=130), 1)]
    alerts = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=55), "m"),
                                    (2, T0 + dt.timedelta(seconds=65), "m"),
                                    (3, T0 + dt.timedelta(seconds=60), None)],
                                   "alert_id long, ts timestamp, msg string")
    delivered = fan_out_alerts(alerts, windows).collect()
    assert [(r.alert_id, r.account_no) for r in delivered] == [(1, "a")]


def test_fan_out_equals_bruteforce(spark, small_dir):
    from kontor.plans.alert_jobs import activation_windows as windows_job, deliveries
    windows = [(r.account_no, r.window_start, r.window_end) for r in windows_job(spark, small_dir).collect()]
    alerts = brute.table(small_dir, "alerts")
    expected = sorted((a["alert_id"], acc) for a in alerts for acc, s, e in windows if s <= a["ts"] < e)
    got = sorted((r.alert_id, r.account_no) for r in deliveries(spark, small_dir).collect())
    assert got == expected


def test_dedupe_alerts_equals_bruteforce(spark, odd_dir):
    alerts = brute.table(odd_dir, "alerts")
    first = {}
    for a in alerts:
        if not a["msg"]:
            continue
        matches = [b["alert_id"] for b in alerts if b["msg"] == a["msg"] and b["alert_id"] < a["alert_id"]
                   and abs((b["ts"] - a["ts"]).total_seconds()) <= 5]
        if matches:
            first[a["alert_id"]] = min(matches)
    expected = {a["alert_id"]: sum(1 for v in first.values() if v == a["alert_id"])
                for a in alerts if a["alert_id"] not in first}
    df = spark.read.parquet(f"{odd_dir}/alerts.parquet")
    got = {r.alert_id: r.n_reposts for r in dedupe_alerts(df, bucket_seconds=600).collect()}
    assert got == expected


def test_deliveries_of_an_alert_follow_one_another(spark):
    at = "timestamp_seconds(1000000020 + id)"
    alerts = spark.range(20).selectExpr("id AS alert_id", f"{at} AS ts", "'m' AS msg")
    windows = spark.range(20).selectExpr("concat('a', id) AS account_no", f"{at} AS window_start", f"{at} + INTERVAL 60 SECONDS AS window_end")
    listed = [r.alert_id for r in fan_out_alerts(alerts, windows).collect()]
    assert len(listed) == 210 and sum(a != b for a, b in zip(listed, listed[1:])) == 19


def test_deliveries_list_windows_by_their_start(spark):
    """Alerts come in order of time and each lists its windows by start, so that the next one repeats most of the list."""
    at = "timestamp_seconds(1000000020 + id * 7 % 20)"
    alerts = spark.range(20).selectExpr("id AS alert_id", f"{at} AS ts", "'m' AS msg")
    windows = spark.range(20).selectExpr("concat('a', id) AS account_no", f"{at} AS window_start", f"{at} + INTERVAL 60 SECONDS AS window_end")
    listed = [(r.ts, r.window_start) for r in fan_out_alerts(alerts, windows).collect()]
    assert len(listed) == 210 and listed == sorted(listed)


def test_busy_accounts_go_on_from_an_open_window_in_several_tasks(spark, capsys):
    cmds = _cmds(spark, [("h", i, (i * 37) % 900) for i in range(120)] + [("a", i, i * 50) for i in range(9)])
    opening = spark.createDataFrame([("h", T0 + dt.timedelta(seconds=170), 4), ("a", T0 + dt.timedelta(seconds=30), 2)],
                                    "account_no string, window_start timestamp, n_commands long")
    split = activation_windows(cmds, 60, opening, ["h"])
    assert sorted(map(repr, split.collect())) == sorted(map(repr, activation_windows(cmds, 60, opening).collect()))
    split.explain()
    assert "_stretch" in capsys.readouterr().out
