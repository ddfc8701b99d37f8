"""Conversation repair against a search of every edit sequence; all chat turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest

from mercata.llm.conversation_repair import Repair, repair_report, repaired_turns
from mercata.llm.edit_paths import EditPlan, EditTree

SCHEMA = "conv_id long, turn long, role string, text string, edit string, fault string"


def every_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest, then ASCII-least edits among all that give a legal order with at most two inserts in a row."""
    found = []
    for inserts in product(range(3), repeat=len(turns) + 1):
        for edits in product("KRD", repeat=len(turns)):
            kinds = [{""}]
            cost = 5 * sum(inserts)
            for place, edit in enumerate([*edits, None]):
                kinds += [{"u", "a"}] * inserts[place]
                if edit is None:
                    break
                initial, must_go, truncated = turns[place]
                if edit == "D":
                    cost += 2
                elif must_go:
                    cost = None
                    break
                else:
                    cost += (edit == "R") + 5 * truncated
                    kinds.append({initial} if edit == "K" else {"u", "a"})
            if cost is None:
                continue
            roles = kinds[1:]
            if roles and roles[0] == {"s"}:
                roles = roles[1:]
                if not roles:
                    continue
            if len(roles) % 2 == 0 and all("ua"[i % 2] in role for i, role in enumerate(roles)):
                text = "".join("I" * inserts[i] + edit for i, edit in enumerate(edits)) + "I" * inserts[-1]
                found.append((cost, text))
    return min(found)


def plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The same edits, with every text spelled out at each step."""
    steps = {"": "us", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(2):
            for state in list(best):
                cost, text = best[state]
                after = steps[state][0]
                best[after] = min(best.get(after, (10 ** 9, "")), (cost + 5, text + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for initial, must_go, truncated in turns:
        after = {}

        def offer(state, cost, text):
            after[state] = min(after.get(state, (10 ** 9, "")), (cost, text))

        for state, (cost, text) in best.items():
            offer(state, cost + 2, text + "D")
            if not must_go:
                offer(steps[state][0], cost + 1 + 5 * truncated, text + "R")
                if initial and initial in steps[state]:
                    offer(initial, cost + 5 * truncated, text + "K")
        best = with_inserts(after)
    return min(best[state] for state in ("", "a") if state in best)


def planned(turns, settle_every: int = 3) -> tuple[int, str]:
    plan, text = EditPlan(), ""
    for i, turn in enumerate(turns, 1):
        plan.add(*turn)
        if i % settle_every == 0:
            text += plan.settled()
    cost, rest = plan.finish()
    return cost, text + rest


def random_turns(draws: random.Random, count: int) -> list[tuple[str, bool, bool]]:
    return [(draws.choice("uuaaas "), draws.random() < 0.2, draws.random() < 0.2) for _ in range(count)]


def test_short_conversations_equal_a_search_of_all_edits():
    draws = random.Random(5)
    for _ in range(150):
        turns = random_turns(draws, draws.randint(0, 4))
        assert planned(turns) == every_repair(turns), turns


@pytest.mark.parametrize("settle_every", [1, 7, 1000])
def test_long_conversations_equal_spelled_out_edits(settle_every):
    draws = random.Random(settle_every)
    for count in [*range(5, 60), 400, 1500]:
        turns = random_turns(draws, count)
        assert planned(turns, settle_every) == plain_repair(turns)


def test_equal_hashes_do_not_hide_a_difference(monkeypatch):
    monkeypatch.setattr("mercata.llm.edit_paths._HASH_MODULUS", 3)
    draws = random.Random(9)
    for count in range(2, 80):
        turns = random_turns(draws, count)
        assert planned(turns, 1000) == plain_repair(turns)


def test_edits_of_an_ordinary_conversation_are_settled_on_the_way():
    plan = EditPlan()
    settled = 0
    for i in range(10_000):
        plan.add("ua"[i % 2])
        if i % 100 == 99:
            settled += len(plan.settled())
            assert len(plan._tree.edits) < 20
    assert settled > 9_900


def test_tree_orders_texts():
    tree = EditTree()
    nodes = {"": 0}
    for text in ["".join(p) for n in range(1, 5) for p in product("DK", repeat=n)]:
        nodes[text] = tree.extended(nodes[text[:-1]], text[-1])
    for a, b in product(nodes, repeat=2):
        assert tree.is_less(nodes[a], nodes[b]) == (a < b)


def digest(*lines: str) -> str:
    return sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_turns(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes."),
        (2, 5, "system", "Rule."), (2, 7, "user", "One."), (2, 7, "user", "One."), (2, 8, "user", "Two."),
        (3, None, None, None), (3, 1, "user", " \n"), (3, 2, "user", ""),
        (4, 1, "assistant", "cut off"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me!\n"),
        (6, 1, "tool", "Found."), (6, 2, "assistant", "Good."),
    ]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(1,), (9,), (9,), (2,), (3,), (4,), (None,), (6,)], "conv_id long")
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_report(turns, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes.")),
        2: (1, 0, 1, 0, 2, 3, "KKDR", digest("system:Rule.", "user:One.", "assistant:Two.")),
        3: (0, 3, 0, 0, 2, 6, "DDD", digest()),
        4: (0, 0, 0, 1, 0, 2, "D", digest()),
        6: (0, 0, 0, 0, 1, 1, "RK", digest("user:Found.", "assistant:Good.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me!\n")),
    }
    edits = repaired_turns(turns).where("conv_id = 2").orderBy("place").collect()
    assert [(e["edit"], e["role"], e["text"], e["fault"]) for e in edits] == [
        ("K", "system", "Rule.", None), ("K", "user", "One.", None), ("D", "user", "One.", "duplicate"),
        ("R", "assistant", "Two.", None)]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_and_conversations():
    texts = [("user", "word " * 400_000 + "."), ("assistant", "Fine.")]
    texts += [("user" if i % 2 == 0 else "assistant", f"Number {i}.") for i in range(3000)]
    repair = Repair((i, role, text) for i, (role, text) in enumerate(texts))
    edits = list(repair)
    assert [e.edit for e in edits] == ["K"] * 3002 and repair.cost == repair.gaps == 0
