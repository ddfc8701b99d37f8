"""Newest upstream writes against a search from every dataset."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mercata.operators import upstream


def searched(edges, times):
    """For each dataset the newest write among all that lead to it."""
    sources = {}
    for source, target in edges:
        sources.setdefault(target, set()).add(source)
    found = {}
    for dataset in sources:
        seen, waiting = set(), [dataset]
        while waiting:
            for source in sources.get(waiting.pop(), ()):
                if source not in seen:
                    seen.add(source)
                    waiting.append(source)
        known = [(-times[s].timestamp(), s) for s in seen - {dataset} if times.get(s)]
        if known:
            found[dataset] = min(known)[1], times[min(known)[1]]
    return found


def run(spark, edges, times):
    links = spark.createDataFrame(edges, "source string, target string")
    written = spark.createDataFrame(list(times.items()), "dataset string, last_written_at timestamp")
    return {r[0]: (r[1], r[2]) for r in upstream.newest_upstream(links, written).collect()}


def made_up(seed, nodes, count, acyclic):
    draws = random.Random(seed)
    edges = [(draws.randrange(nodes), draws.randrange(nodes)) for _ in range(count)]
    edges = [(min(e), max(e)) if acyclic else e for e in edges]
    day = dt.datetime(2024, 1, 1)
    times = {f"d{i}": day + dt.timedelta(hours=draws.randrange(nodes)) if draws.random() < 0.8 else None for i in range(nodes)}
    return [(f"d{a}", f"d{b}") for a, b in edges], times


@pytest.mark.parametrize("seed, acyclic", [(1, True), (2, False), (3, False)])
def test_equals_a_search_from_every_dataset(spark, seed, acyclic):
    edges, times = made_up(seed, 60, 70, acyclic)
    assert run(spark, edges, times) == searched(edges, times)


@pytest.mark.parametrize("closed", [False, True])
def test_long_chains_take_few_rounds(spark, monkeypatch, closed):
    rounds = []
    shorten = upstream._shortened
    monkeypatch.setattr(upstream, "_shortened", lambda edges: rounds.append(1) or shorten(edges))
    _, times = made_up(4, 1000, 0, True)
    edges = [(f"d{i}", f"d{i + 1}") for i in range(999)] + ([("d999", "d0")] if closed else [])
    assert run(spark, edges, times) == searched(edges, times)
    assert len(rounds) <= 12
