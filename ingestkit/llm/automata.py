"""Probabilistic automata learned from example strings by merging states of their prefix tree.

Two states merge when their observed endings and next symbols could come from one distribution (a
Hoeffding test, applied along both subtrees).  What remains is a small automaton that gives every
string a likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Characters are read as classes; the number is how many characters a class holds.
CLASSES = (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G"))
CLASS_OF = {c: (name, len(chars)) for chars, name in CLASSES for c in chars}


def symbol(char: str) -> tuple[str, int]:
    return CLASS_OF.get(char, (char, 1))


@dataclass(eq=False)
class State:
    ends: int = 0
    count: dict[str, int] = field(default_factory=dict)
    to: dict[str, "State"] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return self.ends + sum(self.count.values())


def prefix_tree(strings: list[str]) -> State:
    root = State()
    for text in strings:
        state = root
        for char in text:
            name = symbol(char)[0]
            state.count[name] = state.count.get(name, 0) + 1
            state = state.to.setdefault(name, State())
        state.ends += 1
    return root


def _same(a: int, n: int, b: int, m: int, slack: float) -> bool:
    return abs(a / n - b / m) < slack * (n**-0.5 + m**-0.5)


def compatible(kept: State, tree: State, slack: float) -> bool:
    """``tree`` roots an unmerged subtree, so the walk ends with it."""
    todo = [(kept, tree)]
    while todo:
        a, b = todo.pop()
        n, m = a.total, b.total
        if not n or not m:
            continue
        if not _same(a.ends, n, b.ends, m, slack):
            return False
        for name in a.count.keys() | b.count.keys():
            if not _same(a.count.get(name, 0), n, b.count.get(name, 0), m, slack):
                return False
        todo += [(a.to[name], b.to[name]) for name in a.to.keys() & b.to.keys()]
    return True


def fold(kept: State, tree: State) -> None:
    """Add the counts of a subtree to the automaton, grafting on what it lacks."""
    todo = [(kept, tree)]
    while todo:
        a, b = todo.pop()
        a.ends += b.ends
        for name, n in b.count.items():
            a.count[name] = a.count.get(name, 0) + n
            if name in a.to:
                todo.append((a.to[name], b.to[name]))
            else:
                a.to[name] = b.to[name]


class Automaton:
    """States as (ln chance to end, {symbol: (ln chance, next state)})."""

    def __init__(self, strings: list[str], alpha: float = 0.05):
        slack = math.sqrt(0.5 * math.log(2 / alpha))
        root = prefix_tree(strings)
        kept = [root]
        while border := self._unmerged(kept):
            source, name = border
            state = source.to[name]
            match = next((k for k in kept if compatible(k, state, slack)), None)
            if match is None:
                kept.append(state)
            else:
                source.to[name] = match
                fold(match, state)
        place = {id(k): i for i, k in enumerate(kept)}
        self.states = [
            (
                math.log((k.ends + 0.01) / (k.total + 1)),
                {n: (math.log(c / (k.total + 1)), place[id(k.to[n])]) for n, c in k.count.items()},
            )
            for k in kept
        ]

    @staticmethod
    def _unmerged(kept: list[State]) -> tuple[State, str] | None:
        """The first step that leads from a kept state to one not decided on yet."""
        ids = {id(k) for k in kept}
        return next(((k, n) for k in kept for n in sorted(k.to) if id(k.to[n]) not in ids), None)

    def likelihood(self, text: str) -> float:
        """Mean ln likelihood per character, the end included; steps never seen weigh -9."""
        at, total = 0, 0.0
        for char in text:
            name, size = symbol(char)
            chance, at = self.states[at][1].get(name, (-9.0, at))
            total += chance - math.log(size)
        return (total + self.states[at][0]) / (len(text) + 1)
