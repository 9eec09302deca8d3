"""Histories in blocks, against the statements that list every transaction."""

import random

import pytest
from kontor.plans import ledger_jobs

LINE = ["account_no", "enquiry_partition", "enquiry_offset", "balance", "line_no", "txn_partition", "txn_offset", "txn_event", "txn_amount"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*LINE).collect()), key=repr)


def test_totals_add_up_the_statements(spark, odd_dir):
    listed = {}
    for r in ledger_jobs.balance_statements(spark, odd_dir).collect():
        n, sums = listed.setdefault((r.enquiry_partition, r.enquiry_offset), [0, {}])
        listed[r.enquiry_partition, r.enquiry_offset][0] = n + (r.line_no is not None)
        sums.setdefault(r.txn_event, []).append(r.txn_amount)
    totals = ledger_jobs.statement_totals(spark, odd_dir).collect()
    assert len(totals) == len(listed) > 0
    for r in totals:
        n, sums = listed[r.enquiry_partition, r.enquiry_offset]
        assert (r.n_transactions, r.n_declined) == (n, len(sums.get("declined", [])))
        assert r.credited == pytest.approx(sum(sums.get("credited", []))) and r.debited == pytest.approx(sum(sums.get("debited", [])))
