"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from made_up import prose

from mercata.llm import components
from mercata.llm.components import connected_components
from mercata.llm.exact_dedup import drop_exact_copies, judge_exact_copies
from mercata.llm.near_dedup import drop_near_copies, near_duplicate_groups


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for key, text in texts:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((-len(text or ""), key is None, key or 0, key))
    rows = judge_exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(group)[3], len(group))
    kept = [row for row in rows if row.kept]
    assert len(kept) == len(groups) and all(row.doc_id == row.keep_id for row in kept)


def test_full_filter_changes_nothing(docs, texts):
    rows = judge_exact_copies(docs, max_blocks=1)
    assert rows.where("kept").count() == judge_exact_copies(docs).where("kept").count()


def test_exact_copies_keep_columns(docs, no_docs):
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.where("kept = 'k'").count() == left.count()
    assert drop_exact_copies(no_docs).count() == 0


def _groups(texts, words, percent):
    sets = []
    for _, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    lowest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    members = defaultdict(list)
    for i, (key, _) in enumerate(texts):
        members[lowest[i]].append(float("inf") if key is None else key)
    return sorted((float("inf") if key is None else key, len(sets[i]), min(members[lowest[i]]))
                  for i, (key, _) in enumerate(texts))


def _found(rows):
    known = [float("inf") if key is None else key for row in rows for key in (row.doc_id, row.component_id)]
    return sorted(zip(known[::2], [row.n_shingles for row in rows], known[1::2]))


def test_near_copies(docs, texts):
    assert _found(near_duplicate_groups(docs, words=4).collect()) == _groups(texts, 4, 80)


def test_chains_of_changed_texts(spark):
    # Each text changes one more word than the one before, so only neighbours are similar.
    draws = random.Random(5)
    words = [str(draws.random()) for _ in range(100)]
    rows = []
    for key in range(30):
        words[key * 3] = f"changed{key}"
        rows.append((key, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(near_duplicate_groups(frame).collect()) == _groups(rows, 5, 80)


def test_near_copies_keep_columns(docs, no_docs):
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == {1, 4, 5, 6, 7, 8, 11, 12, None}
    assert drop_near_copies(no_docs).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    # Made-up rows: near copies and unrelated texts that share an id or have none.
    base, other, third = prose(21, 120), prose(22, 120), prose(23, 120)
    rows = [(1, base, "a"), (2, base + " end", "b"), (2, other, "c"), (3, third, "d"), (3, third + " end", "e"),
            (None, base + " last", "f"), (None, prose(24, 120), "g"), (5, prose(25, 120), "h"), (5, prose(25, 120), "h"),
            (None, None, "i"), (None, None, "i")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(3).checkpoint()
    left = sorted(row.name for row in drop_near_copies(frame).collect())
    assert left in (list("acdghii"), list("aceghii"))
    groups = near_duplicate_groups(frame).collect()
    assert len(groups) == len(rows) and sum(row.kept for row in groups) == len(left)


def test_components(spark):
    draws = random.Random(2)
    links = [(draws.randrange(300), draws.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 480)]
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {x: top(x) for x in parent}


def test_a_chain_in_order_takes_few_rounds(spark, monkeypatch):
    rounds = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df, purpose: rounds.append(purpose) or store(df, purpose))
    found = connected_components(spark.range(999).selectExpr("id AS a", "id + 1 AS b"))
    assert found.where("component = 0").count() == 1000
    assert rounds.count("links") - 1 <= 12
