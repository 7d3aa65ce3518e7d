"""The cheapest edits that make roles alternate, by Hirschberg's divide and conquer (1975).

An automaton of four states accepts the role initials ``(s?(ua)+)?``. A *step* says, for each state before and after
it, what the cheapest edits between them cost, and how their audit sorts among those from the same state. A row of a
conversation is a step, and so is any stretch of rows, which lets the same search run over the segments of a long one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)
TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# The kind of a row is its role's initial, "?" standing for any other, and then its fault's, "-" standing for none.
ROW_KINDS = [initial + fault for initial in "sua?" for fault in "-bdt"]
# Follows a conversation's last row. It makes the closing insertions and leads back to the start.
END = "$$"

Step = Sequence[Sequence[tuple]]


@dataclass(frozen=True)
class Costs:
    """What each edit costs, and what is added for a truncated row that stays. Keeping a row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0."
            )


class Way(NamedTuple):
    """Edits, with the role that each gives its row, if any. Ways sort by cost and then by audit."""

    cost: float
    audit: str
    roles: tuple[str | None, ...] = ()

    def then(self, cost: int, edit: str, role: str | None = None) -> "Way":
        """This way with one more edit."""
        return Way(self.cost + cost, self.audit + edit, (*self.roles, role))


def row_steps(costs: Costs) -> dict[str, Step]:
    """The step of each kind of row, with the best `Way` between every two states."""

    def best_ways(kind: str, state: int) -> list[Way]:
        ways = list(_ways(kind, state, costs))
        return [
            min((way for end, way in ways if end == after), default=Way(math.inf, ""))
            for after in STATES
        ]

    return {
        kind: [best_ways(kind, state) for state in STATES] for kind in [*ROW_KINDS, END]
    }


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states between the ``steps`` on the cheapest way from ``start`` to ``end`` that has the least audit.

    The audits that lead to the middle all end with the edit of the same row, so none is the beginning of another, and
    their order decides that of the whole audits.
    """
    if len(steps) < 2:
        return []
    first = steps[: len(steps) // 2]
    second = steps[len(steps) // 2 :]
    ahead = forward(first, start)
    behind = backward(second, end)
    middle = min(
        STATES, key=lambda state: (ahead[state][0] + behind[state], ahead[state][1])
    )
    return [*crossings(first, start, middle), middle, *crossings(second, middle, end)]


def forward(steps: Sequence[Step], start: int) -> list[tuple[float, int]]:
    """For each state, the least cost of reaching it, and the rank among the four of the least audit that does so."""
    best = [(0 if state == start else math.inf, 0) for state in STATES]
    for step in steps:
        reached = [
            min(
                (cost + ways[after][0], rank, ways[after][1])
                for (cost, rank), ways in zip(best, step)
            )
            for after in STATES
        ]
        audits = sorted(way[1:] for way in reached)
        best = [(way[0], audits.index(way[1:])) for way in reached]
    return best


def backward(steps: Sequence[Step], end: int) -> list[float]:
    """For each state, the least cost of getting from it to ``end``."""
    best = [0 if state == end else math.inf for state in STATES]
    for step in reversed(steps):
        best = [min(way[0] + rest for way, rest in zip(ways, best)) for ways in step]
    return best


def as_one_step(steps: Sequence[Step]) -> Step:
    """The step that stands for a whole stretch."""
    return [forward(steps, state) for state in STATES]


def _ways(kind: str, state: int, costs: Costs) -> Iterator[tuple[int, Way]]:
    """All sensible ways past a row, each with the state that it ends in: some insertions, and then one edit."""
    (initial, fault), way = kind, Way(0, "")
    surcharge = costs.truncated if fault == "t" else 0
    for _ in STATES:
        role = "assistant" if state == ASKED else "user"
        if kind != END:
            yield state, way.then(costs.delete, "D")
        elif state in (START, ANSWERED):
            yield START, way
        if fault in "-t":
            yield TRANSITIONS[state, role[0]], way.then(
                costs.rerole + surcharge, "R", role
            )
            if (state, initial) in TRANSITIONS:
                yield TRANSITIONS[state, initial], way.then(surcharge, "K")
        state = TRANSITIONS[state, role[0]]
        way = way.then(costs.insert, "I", role)
