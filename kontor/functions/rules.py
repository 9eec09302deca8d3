"""The ledger's decision rule for one command.

``decide`` takes one command; ``decide_run`` takes all commands of an account
in a row and gives the same events and balances, bit for bit.

With ``b`` the balance before the command:

* deposit ``a``: credited, ``b + a``; counts as a transaction.
* withdraw ``a``: debited with ``b - a`` when ``a <= b``, else declined with
  ``b``; both count as transactions.
* get_balance: balance, ``b``; not a transaction.

Amounts are IEEE doubles applied in account order; a negative withdrawal is
therefore always debited and raises the balance.
"""

from __future__ import annotations

import numpy as np

from kontor.schemas import BALANCE, CREDITED, DEBITED, DECLINED, DEPOSIT, WITHDRAW

SHORT_RUN = 48


def decide(balance: float, command: str, amount: float | None) -> tuple[str, float, int]:
    """(event, new balance, transaction increment) for one command."""
    if command == DEPOSIT:
        return CREDITED, balance + amount, 1
    if command == WITHDRAW:
        if amount <= balance:
            return DEBITED, balance - amount, 1
        return DECLINED, balance, 1
    return BALANCE, balance, 0


def decide_run(balance: float, signs: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(balances, declined) of one account's commands in order, from ``balance`` on.

    ``signs`` is 1 for a deposit, -1 for a withdrawal and 0 for a command that changes nothing.
    ``numpy`` accumulates doubles one after the other, as the ledger does, so a stretch without a
    declined withdrawal is added at once. After a decline the next few commands are taken singly.
    """
    n, at, width = len(signs), 0, len(signs)
    balances, declined = np.empty(n), np.zeros(n, bool)
    while at < n:
        if n > SHORT_RUN and width > SHORT_RUN:
            to = min(n, at + width)
            # adding -0.0 leaves every balance as it is
            changes = np.where(signs[at:to] == 0, -0.0, signs[at:to] * amounts[at:to])
            run = np.add.accumulate(np.concatenate(([balance], changes)))
            short = (signs[at:to] < 0) & ~(amounts[at:to] <= run[:-1])
            fits = int(short.argmax()) if short.any() else to - at
            balances[at:at + fits] = run[1:fits + 1]
            balance, at, width = float(run[fits]), at + fits, 2 * width if at + fits == to else 0
            continue
        to = min(n, at + SHORT_RUN)
        for i, sign, amount in zip(range(at, to), signs[at:to].tolist(), amounts[at:to].tolist()):
            if sign > 0:
                balance += amount
            elif sign < 0:
                if amount <= balance:
                    balance -= amount
                else:
                    declined[i] = True
            balances[i] = balance
        at, width = to, 4 * SHORT_RUN
    return balances, declined


def decide_runs(bounds: np.ndarray, openings: np.ndarray, signs: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``decide_run`` for many accounts: account i holds the commands from ``bounds[i]`` to ``bounds[i + 1]``.

    Most accounts have a few commands only, for which a plain loop is quicker than array functions.
    """
    declined, long = np.zeros(len(signs), bool), np.flatnonzero(np.diff(bounds) > SHORT_RUN).tolist()
    ends, opened = bounds.tolist(), openings.tolist()
    sign, amount, out = signs.tolist(), amounts.tolist(), [0.0] * len(signs)
    skipped = set(long)
    for account, balance in enumerate(opened):
        if account in skipped:
            continue
        for i in range(ends[account], ends[account + 1]):
            if sign[i] > 0:
                balance += amount[i]
            elif sign[i] < 0:
                if amount[i] <= balance:
                    balance -= amount[i]
                else:
                    declined[i] = True
            out[i] = balance
    balances = np.array(out, float)
    for account in long:
        here = slice(ends[account], ends[account + 1])
        balances[here], declined[here] = decide_run(opened[account], signs[here], amounts[here])
    return balances, declined
