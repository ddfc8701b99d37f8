"""Cheapest edits that make a sequence of turns follow the chat order.

The repaired turns are an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. Edits are planned turn by turn: for each
place in that order (a state) the cheapest edits so far are kept. They share
their beginnings: each is the last node of a path, linked to the edits before
it. Of equally cheap edits the one that spells the ASCII-least text wins. Two
paths are compared by looking for their longest common beginning: hashes of
whole paths and links to the ancestors 1, 2, 4, ... steps back find it in a few
steps, and the nodes there show whether equal hashes meant equal edits.
"""

from __future__ import annotations

from collections.abc import Sequence

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
# The state that a turn with this role initial leads to, where the order allows it.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# The turn that a new role or an inserted turn gives.
FILLED = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
# A path this much dearer than the one that ends with an assistant turn can't win any more, whatever follows.
HOPELESS = {START: DELETE_COST, SYSTEM: 0}

_HASH_BASE, _HASH_MODULUS = 1_000_003, (1 << 61) - 1


class EditTree:
    """Edit texts that share their beginnings. Node 0 is the empty text."""

    def __init__(self):
        self.edits, self.depths, self.hashes = [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]

    def extended(self, node: int, edit: str) -> int:
        """A new node for the text of ``node`` followed by ``edit``."""
        self.edits.append(edit)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * _HASH_BASE + ord(edit)) % _HASH_MODULUS)
        links, ancestor = [], node
        while True:
            links.append(ancestor)
            if len(self.ancestors[ancestor]) < len(links):
                break
            ancestor = self.ancestors[ancestor][len(links) - 1]
        self.ancestors.append(links)
        return len(self.edits) - 1

    def at_depth(self, node: int, depth: int) -> int:
        """The beginning of ``node`` with ``depth`` edits."""
        steps = self.depths[node] - depth
        while steps:
            jump = steps.bit_length() - 1
            node = self.ancestors[node][jump]
            steps -= 1 << jump
        return node

    def parted(self, a: int, b: int, values: Sequence[int]) -> tuple[int, int]:
        """The first beginnings of ``a`` and ``b``, equally deep, whose ``values`` differ."""
        for jump in reversed(range(len(self.ancestors[a]))):
            if jump < len(self.ancestors[a]):
                up, other = self.ancestors[a][jump], self.ancestors[b][jump]
                if values[up] != values[other]:
                    a, b = up, other
        return a, b

    def spelled(self, node: int, above: int = 0) -> str:
        """The text of ``node`` after its beginning ``above``."""
        edits = []
        while node != above:
            edits.append(self.edits[node])
            node = self.ancestors[node][0]
        return "".join(reversed(edits))

    def is_less(self, a: int, b: int) -> bool:
        """Whether the text of ``a`` comes before that of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        first, second = self.at_depth(a, depth), self.at_depth(b, depth)
        if first == second:
            return self.depths[a] < self.depths[b]
        if self.hashes[first] != self.hashes[second]:
            first, second = self.parted(first, second, self.hashes)
            if self.ancestors[first][0] == self.ancestors[second][0]:
                return self.edits[first] < self.edits[second]
        # Equal hashes at different nodes: only the texts themselves tell.
        return self.spelled(a) < self.spelled(b)

    def common(self, nodes: list[int]) -> int:
        """The last node that all ``nodes`` begin with."""
        shared = nodes[0]
        for node in nodes[1:]:
            depth = min(self.depths[shared], self.depths[node])
            a, b = self.at_depth(shared, depth), self.at_depth(node, depth)
            if a != b:
                a, b = self.parted(a, b, range(len(self.edits)))
                a = self.ancestors[a][0]
            shared = a
        return shared


class EditPlan:
    """The cheapest edits of one sequence of turns, taken in one turn at a time.

    Edits that all remaining paths share are settled: :meth:`settled` hands
    them out and forgets them, so what is held does not grow with the length
    of an ordinary conversation.
    """

    def __init__(self):
        self._tree = EditTree()
        self._best: dict[int, tuple[int, int]] = {START: (0, 0)}
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, node: int, edit: str) -> None:
        """Take the path ``node`` and ``edit`` as the way to ``state`` if it is better than the present one."""
        present = best.get(state)
        if present is None or cost < present[0]:
            best[state] = cost, self._tree.extended(node, edit)
        elif cost == present[0]:
            other = self._tree.extended(node, edit)
            if self._tree.is_less(other, present[1]):
                best[state] = cost, other

    def _insert(self) -> None:
        """Consider inserted turns: a user turn, then an assistant turn."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self._best:
                cost, node = self._best[state]
                self._offer(self._best, FILLED[state], cost + INSERT_COST, node, INSERT)

    def add(self, initial: str, must_go: bool = False, truncated: bool = False) -> None:
        """The next turn, by the initial of its role; ``must_go`` turns can only be deleted."""
        best: dict[int, tuple[int, int]] = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, (cost, node) in self._best.items():
            self._offer(best, state, cost + DELETE_COST, node, DELETE)
            if not must_go:
                if (state, initial) in NEXT:
                    self._offer(best, NEXT[state, initial], cost + extra, node, KEEP)
                self._offer(best, FILLED[state], cost + REROLE_COST + extra, node, REROLE)
        self._best = best
        self._insert()
        limit = self._best[ASSISTANT][0]
        for state, more in HOPELESS.items():
            if state in self._best and self._best[state][0] > limit + more:
                del self._best[state]

    def settled(self) -> str:
        """Edits that no later turn can change, after those handed out before."""
        shared = self._tree.common([node for _, node in self._best.values()])
        edits = self._tree.spelled(shared)
        tree = EditTree()
        copies = {shared: 0}
        for state, (cost, last) in self._best.items():
            path, node = [], last
            while node not in copies:
                path.append(node)
                node = self._tree.ancestors[node][0]
            for old in reversed(path):
                copies[old] = tree.extended(copies[self._tree.ancestors[old][0]], self._tree.edits[old])
            self._best[state] = cost, copies[last]
        self._tree = tree
        return edits

    def finish(self) -> tuple[int, str]:
        """The cost of all edits, and those not handed out yet."""
        ends = [self._best[state] for state in (START, ASSISTANT) if state in self._best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self._tree.is_less(other, node):
                cost, node = other_cost, other
        return cost, self._tree.spelled(node)
