"""Deterministic automata over bytes: regular expressions, subset construction, minimisation.

``compile_rules`` turns several expressions into one table of transitions that follows all of
them at once. ``scan`` runs such a table over a long byte string in one pass: the string is cut
into equal lanes that advance together, one vectorised table lookup for each step. A lane starts
in the start state at first; lanes whose predecessor ended in another state are run again from
that state until all agree, so cuts never change the result.

Expressions may hold literals, ``\\xHH``, other escaped characters, ``[...]`` classes with ranges,
groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

LANES = 8192


class _Reader:
    """Reads an expression into nested tuples: ("set", bytes), ("cat" | "alt", *parts), ("star", part)."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def peek(self) -> str:
        return self.text[self.at: self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def character(self) -> int:
        c = self.take()
        if c != "\\":
            return ord(c)
        if (c := self.take()) != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2: self.at], 16)

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("alt", *parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() and self.peek() not in "|)":
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                c = self.take()
                if c == "{":
                    end = self.text.index("}", self.at)
                    part, self.at = ("cat", *[part] * int(self.text[self.at: end])), end + 1
                else:
                    part = {"?": ("alt", part, ("cat",)), "*": ("star", part), "+": ("cat", part, ("star", part))}[c]
            parts.append(part)
        return ("cat", *parts)

    def atom(self) -> tuple:
        if self.peek() == "(":
            self.take()
            part = self.alternatives()
            self.take()
            return part
        members = set()
        if self.peek() == "[":
            self.take()
            while self.peek() != "]":
                first = last = self.character()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    last = self.character()
                members.update(range(first, last + 1))
            self.take()
        else:
            members.add(self.character())
        if self.any_case:
            members |= {ord(f(chr(b))) for b in members if b < 128 for f in (str.lower, str.upper)}
        return ("set", frozenset(members))


def parse(pattern: str, any_case: bool = False) -> tuple:
    return _Reader(pattern, any_case).alternatives()


def backwards(tree: tuple) -> tuple:
    """The expression that matches the same strings read from their end."""
    kind, *parts = tree
    if kind == "set":
        return tree
    parts = [backwards(p) for p in parts]
    return (kind, *(parts[::-1] if kind == "cat" else parts))


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; ``accepts[state]`` has bit k if expression k has
    just matched; state 0 is the start. ``dead`` is the state that nothing leaves, or -1."""

    table: np.ndarray
    accepts: np.ndarray
    dead: int

    def longest(self, data: bytes, start: int, stop: int, step: int = 1) -> int:
        """The place just past the longest match from ``start`` towards ``stop`` (for ``step`` -1, of
        its last byte, which is where the match begins in reading order); -1 if none."""
        state, found = 0, start if self.accepts[0] else -1
        for i in range(start, stop, step):
            state = self.table[state, data[i]]
            if state == self.dead:
                break
            if self.accepts[state]:
                found = i + (step > 0)
        return found


def compile_rules(trees: Sequence[tuple], anywhere: bool = False) -> Automaton:
    """One minimal automaton for all expressions. ``anywhere``: a match may begin at any byte."""
    empty: list[list[int]] = []  # moves without a byte
    moves: list[tuple[frozenset, int] | None] = []

    def node() -> int:
        empty.append([])
        moves.append(None)
        return len(moves) - 1

    def build(tree: tuple, start: int) -> int:
        kind, *parts = tree
        if kind == "set":
            end = node()
            moves[start] = (parts[0], end)
            return end
        if kind == "cat":
            for part in parts:
                inner = node()
                empty[start].append(inner)
                start = build(part, inner)
            return start
        end = node()
        for part in parts:
            inner = node()
            empty[start].append(inner)
            last = build(part, inner)
            empty[last].append(inner if kind == "star" else end)
            if kind == "star":
                empty[last].append(end)
        if kind == "star":
            empty[start].append(end)
        return end

    def closure(nodes: set[int]) -> frozenset[int]:
        todo, seen = list(nodes), set(nodes)
        while todo:
            for n in empty[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(n for n in seen if moves[n] or n in ends)

    root = node()
    ends: dict[int, int] = {}
    for k, tree in enumerate(trees):
        first = node()
        empty[root].append(first)
        ends[build(tree, first)] = 1 << k

    start = closure({root})
    states, rows, at = {start: 0}, [], [start]
    for members in at:  # subset construction; ``at`` grows while it is read
        targets: dict[int, set[int]] = {}
        for n in members:
            for byte in moves[n][0] if moves[n] else ():
                targets.setdefault(byte, set()).add(moves[n][1])
        reached: dict[frozenset, frozenset] = {}
        row = np.full(256, -1, np.int64)
        for byte in range(256):
            key = frozenset(targets.get(byte, ()))
            if key not in reached:
                reached[key] = closure(set(key) | ({root} if anywhere else set()))
            after = reached[key]
            if after not in states:
                states[after] = len(at)
                at.append(after)
            row[byte] = states[after]
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({ends[n] for n in members if n in ends}) for members in at])

    block = np.unique(accepts, return_inverse=True)[1]
    while True:  # minimisation: split blocks until their states agree on where each byte leads
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    order = np.unique(block, return_index=True)[1]
    order = np.r_[order[block[order] == block[0]], order[block[order] != block[0]]]
    place = np.empty(len(order), np.int64)
    place[block[order]] = np.arange(len(order))
    table, accepts = place[block[table[order]]], accepts[order]
    dead = [s for s in range(len(table)) if not accepts[s] and (table[s] == s).all()]
    return Automaton(table.astype(np.int32), accepts, dead[0] if dead else -1)


def scan(automaton: Automaton, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the bytes after which some expression has matched, and the states there."""
    n, count = len(data), len(automaton.table)
    lanes = int(min(LANES, max(1, n // 256)))
    steps = -(-n // lanes)
    columns = np.zeros(lanes * steps, np.uint8)
    columns[:n] = data
    columns = np.ascontiguousarray(columns.reshape(lanes, steps).T).astype(np.int32)
    # Accepting states get the highest numbers, so one comparison finds them.
    order = np.argsort(automaton.accepts != 0, kind="stable")
    place = np.empty(count, np.int32)
    place[order] = np.arange(count, dtype=np.int32)
    table = (place[automaton.table[order]] * 256).ravel()
    first_accepting = int((automaton.accepts == 0).sum()) * 256
    begin = np.full(lanes, place[0] * 256, np.int32)
    end = begin.copy()
    hits: dict[int, list[tuple[int, int]]] = {}
    todo = np.arange(lanes)
    while len(todo):
        for lane in todo[[int(x) in hits for x in todo]] if hits else ():
            del hits[int(lane)]
        state = begin[todo]
        every = len(todo) == lanes
        for t in range(steps):
            state = table[state + (columns[t] if every else columns[t, todo])]
            if state.max() >= first_accepting:
                for k in np.flatnonzero(state >= first_accepting):
                    hits.setdefault(int(todo[k]), []).append((t, int(state[k])))
        end[todo] = state
        todo = 1 + np.flatnonzero(begin[1:] != end[:-1])
        begin[todo] = end[todo - 1]
    found = sorted((lane * steps + t, s) for lane, own in hits.items() for t, s in own)
    found = [(p, order[s // 256]) for p, s in found if p < n]
    return np.array([p for p, _ in found], np.int64), np.array([s for _, s in found], np.int64)
