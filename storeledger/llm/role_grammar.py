"""Cheapest repair of a sequence of roles by a generalised LR parse.

The grammar's automaton reads one symbol a turn. All ways to read the turns so far are kept at once as a graph of stacks: a stack is its top
state and the stack below it, and equal stacks are one node. Every turn may be kept, given another role or deleted, and turns may be
inserted; where several edits lead to the same stack, the one with the smallest (cost, audit) stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from os.path import commonprefix

#: An optional system turn and then pairs of user and assistant, or nothing at all. Recursion on the left keeps stacks short.
ROLES = (("start", ""), ("start", "pairs"), ("start", "s pairs"), ("pairs", "u a"), ("pairs", "pairs u a"))
#: Roles that a turn can be given, or an inserted turn can have.
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: A reading that costs this much more than the cheapest can't win any more: with two insertions and a deletion the cheapest can go on as it would.
HOPELESS = 2 * INSERT + DELETE + UNFINISHED
#: Edits are settled whenever a reading has grown by this many.
_SETTLE = 128

Reading = tuple[int, str, str]


class Stacks:
    """The stacks that a grammar can form, by number; the first rule's left side is what the whole sequence must be."""

    def __init__(self, rules: tuple[tuple[str, str], ...]):
        self.rules = [(left, tuple(right.split())) for left, right in rules]
        self.inner = {left for left, _ in self.rules}
        self.goal = self.rules[0][0]
        #: Each stack's top state (a set of rules with the place reached in each) and the stack below.
        self.nodes: list[tuple[frozenset, int]] = []
        self.numbers: dict[tuple[frozenset, int], int] = {}
        top = self._number(self._opened({(r, 0) for r, (left, _) in enumerate(self.rules) if left == self.goal}), -1)
        self.first = self._reduced(top)
        self.shift = cache(self._shift)

    def _number(self, state: frozenset, below: int) -> int:
        node = (state, below)
        if node not in self.numbers:
            self.numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self.numbers[node]

    def _opened(self, items: set[tuple[int, int]]) -> frozenset:
        waiting, found = list(items), set(items)
        while waiting:
            rule, place = waiting.pop()
            wanted = self.rules[rule][1][place : place + 1]
            new = {(r, 0) for r, (left, _) in enumerate(self.rules) if (left,) == wanted} - found
            found |= new
            waiting += new
        return frozenset(found)

    def _onto(self, stack: int, symbol: str) -> int | None:
        moved = {(r, place + 1) for r, place in self.nodes[stack][0] if self.rules[r][1][place : place + 1] == (symbol,)}
        return self._number(self._opened(moved), stack) if moved else None

    def _reduced(self, stack: int) -> tuple[int, ...]:
        """The stack and all that finished rules turn it into, without those that can't go on."""
        waiting, found = [stack], {stack}
        while waiting:
            here = waiting.pop()
            for rule, place in self.nodes[here][0]:
                left, right = self.rules[rule]
                if place < len(right) or left == self.goal:
                    continue
                below = here
                for _ in right:
                    below = self.nodes[below][1]
                after = self._onto(below, left)
                if after is not None and after not in found:
                    found.add(after)
                    waiting.append(after)
        return tuple(sorted(s for s in found if self.complete(s) or any(
            self.rules[r][1][p : p + 1] and self.rules[r][1][p] not in self.inner for r, p in self.nodes[s][0])))

    def _shift(self, stack: int, symbol: str) -> tuple[int, ...]:
        after = self._onto(stack, symbol)
        return () if after is None else self._reduced(after)

    def complete(self, stack: int) -> bool:
        """Whether the turns read so far are a whole sequence."""
        return any(self.rules[r][0] == self.goal and p == len(self.rules[r][1]) for r, p in self.nodes[stack][0])


@cache
def _role_stacks() -> Stacks:
    return Stacks(ROLES)


class Repair:
    """Repairs one sequence of turns as they come. A reading is its cost, its audit (an initial for each edit: Keep, Rerole, Delete, Insert)
    and the roles given on the way. What all readings have in common is settled and handed on, so memory doesn't grow with the sequence."""

    def __init__(self, settled: Callable[[str, str, str], None]):
        self.stacks, self.settled = _role_stacks(), settled
        self.turns: list[tuple[str, str]] = []
        self.audit: list[str] = []
        self.readings = self._inserted({stack: (0, "", "") for stack in self.stacks.first})
        self.grown = 0

    def _inserted(self, readings: dict[int, Reading]) -> dict[int, Reading]:
        waiting = list(readings)
        while waiting:
            stack = waiting.pop()
            cost, audit, roles = readings[stack]
            for symbol in NAMES:
                new = (cost + INSERT, audit + "I", roles + symbol)
                for after in self.stacks.shift(stack, symbol):
                    if after not in readings or new < readings[after]:
                        readings[after] = new
                        waiting.append(after)
        return readings

    def add(self, role: str, text: str, must_go: bool, unfinished: bool) -> None:
        """Read the next turn; one that must go can only be deleted, and an unfinished one costs extra if it stays."""
        self.turns.append((role, text))
        out: dict[int, Reading] = {}

        def offer(stacks: Iterable[int], new: Reading) -> None:
            for stack in stacks:
                if stack not in out or new < out[stack]:
                    out[stack] = new

        for stack, (cost, audit, roles) in self.readings.items():
            offer((stack,), (cost + DELETE, audit + "D", roles + "-"))
            if not must_go:
                cost += UNFINISHED * unfinished
                offer(self.stacks.shift(stack, role[:1]), (cost, audit + "K", roles + "="))
                for symbol in NAMES:
                    offer(self.stacks.shift(stack, symbol), (cost + REROLE, audit + "R", roles + symbol))
        out = self._inserted(out)
        limit = min(cost for cost, _, _ in out.values()) + HOPELESS
        self.readings = {stack: reading for stack, reading in out.items() if reading[0] <= limit}
        self.grown += 1
        if self.grown >= _SETTLE:
            self._settle(min(len(commonprefix([r[i] for r in self.readings.values()])) for i in (1, 2)))
            self.grown = 0

    def _settle(self, size: int) -> None:
        _, audit, roles = next(iter(self.readings.values()))
        used = 0
        for edit, given in zip(audit[:size], roles[:size]):
            role, text = ("", "") if edit == "I" else self.turns[used]
            used += edit != "I"
            if edit != "D":
                self.settled(edit, role if edit == "K" else NAMES[given], text)
        self.turns = self.turns[used:]
        self.audit.append(audit[:size])
        self.readings = {stack: (cost, a[size:], r[size:]) for stack, (cost, a, r) in self.readings.items()}

    def close(self) -> tuple[int, str]:
        """The cost and the audit of the cheapest repair."""
        best = min(reading for stack, reading in self.readings.items() if self.stacks.complete(stack))
        self.readings = {0: best}
        self._settle(len(best[1]))
        return best[0], "".join(self.audit)
