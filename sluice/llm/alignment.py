"""The cheapest way to turn a sequence of chat turns into an alternating conversation.

Turns are given by the first letters of their roles and of their faults. A conversation is
empty, or an optional system turn and then pairs of a user and an assistant turn. The turns are
aligned with the grammar's string of every feasible length (Wagner and Fischer's table). Seen
from their end these strings are all alike, so one table serves every length. Only cells that a
path no dearer than the best one known can pass are computed (Ukkonen's band).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 40


def incumbent(roles: str, faults: str) -> int:
    """The cost of a repair found in one pass: a missing partner is inserted, other roles are changed."""
    cost, expected, system, turns = 0, "u", False, 0
    for role, fault in zip(roles, faults):
        if fault in "bd":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if role == "s" and not turns and not system:
            system = True
            continue
        turns += 1
        if role == expected or role not in "ua":
            cost += REROLE * (role != expected)
            expected = "a" if expected == "u" else "u"
        else:
            cost += INSERT
    cost += INSERT * (expected == "a") + 2 * INSERT * (system and not turns)
    return min(cost, DELETE * len(roles))


class _Table:
    """Costs of mending the turns from ``i`` on so that ``m`` turns come out, in a band of ``m``.

    Column c of row i stands for ``m = live[i] - down + c``, where ``live`` counts the turns that
    may stay. Of the rows, every few hundredth is kept; those between are computed again.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.n = roles, len(roles)
        must_go = np.array([f in "bd" for f in faults], bool)
        self.keep = np.where(np.array([f == "t" for f in faults], bool), TRUNCATED, 0)
        self.live = np.append(np.cumsum(~must_go[::-1])[::-1], 0).tolist()
        cut = int((self.keep > 0).sum())
        spare = incumbent(roles, faults) - DELETE * int(must_go.sum()) - TRUNCATED * cut
        # Deleting a truncated turn costs one more than keeping it, deleting another one four.
        self.down = min(spare, cut) + max(spare - cut, 0) // DELETE
        self.columns = np.arange(self.down + spare // INSERT + 1)
        self.step = isqrt(self.n) + 1
        made = self.columns - self.down
        self.kept = {self.n: np.where(made < 0, NEVER, INSERT * made)}

    def above(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row ``i`` from the row after it."""
        if self.live[i] == self.live[i + 1]:
            best = below + DELETE
        else:
            user_due = (self.live[i] - self.down + self.columns) % 2 == 0
            change = np.where(user_due, REROLE * (self.roles[i] != "u"), REROLE * (self.roles[i] != "a"))
            best = np.minimum(below + self.keep[i] + change, np.append(below[1:], NEVER) + DELETE)
        return np.minimum.accumulate(best - INSERT * self.columns) + INSERT * self.columns

    def upwards(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each row with the number of the turn before it, from the last row to the first."""
        row = self.kept[self.n]
        for i in range(self.n - 1, -1, -1):
            yield i, row
            row = self.above(i, row)
            if i % self.step == 0:
                self.kept[i] = row
        yield -1, row

    def downwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row with the one after it, from the first row on."""
        for start in range(0, self.n, self.step):
            end = min(start + self.step, self.n)
            rows = [self.kept[end]]
            for i in range(end - 1, start - 1, -1):
                rows.append(self.above(i, rows[-1]))
            rows.reverse()
            yield from zip(rows, rows[1:])


def align(roles: str, faults: str) -> tuple[int, str]:
    """The least cost and its audit: a letter for each edit in order, of the audits at that cost
    the first one in ASCII order.

    ``faults`` has ``b`` (blank) and ``d`` (duplicate) for turns that must go, ``t`` for truncated
    ones. Edits are Delete, Insert, Keep and Rerole.
    """
    table = _Table(roles, faults)
    # Audits under way: the turn and the number of turns to come with which the pairs begin.
    cheapest, starts = NEVER, []
    for i, row in table.upwards():
        made = table.live[i + 1] - table.down + table.columns
        if i < 0:
            least, allowed = 0, (made >= 0) & (made % 2 == 0)
        elif roles[i] == "s" and table.live[i] > table.live[i + 1]:
            least, allowed = DELETE * i + int(table.keep[i]), (made >= 2) & (made % 2 == 0)
        else:
            continue
        costs = np.where(allowed, row + least, NEVER)
        best = int(costs.min())
        if best < cheapest:
            cheapest, starts = best, []
        if best == cheapest:
            starts += [(i + 1, int(m)) for m in made[costs == best]]
    return cheapest, min(_audits(table, starts))


def _audits(table: _Table, starts: list[tuple[int, int]]) -> list[str]:
    """For each start, the first of its cheapest audits in ASCII order."""
    paths = [[first, due, ["D" * (first - 1) + "K"] if first else []] for first, due in starts]
    for i, (here, below) in enumerate(table.downwards()):
        stays = table.live[i] - table.live[i + 1]
        for path in paths:
            first, due, edits = path
            if i < first:
                continue
            column = due - table.live[i] + table.down
            while True:
                deleted = column + stays
                if deleted < len(below) and below[deleted] + DELETE == here[column]:
                    edits.append("D")
                    break
                if column and due and here[column - 1] + INSERT == here[column]:
                    edits.append("I")
                    column, due = column - 1, due - 1
                    continue
                edits.append("K" if table.roles[i] == ("a" if due % 2 else "u") else "R")
                due -= 1
                break
            path[1] = due
    return ["".join(edits) + "I" * due for _, due, edits in paths]


def new_roles(audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn that comes out, the number of the turn it was (from 1; none if inserted) and
    its role if it is a new one."""
    left = len(audit) - audit.count("D")
    turn = 0
    for edit in audit:
        turn += edit != "I"
        if edit != "D":
            role = "assistant" if left % 2 else "user"
            yield (None if edit == "I" else turn), (None if edit == "K" else role)
            left -= 1
