"""Buyers of every period against exact distinct counts."""

from __future__ import annotations

from collections import defaultdict

from mercata.operators.analytics import buyers
from mercata.plans import commerce, warehouse_jobs


def test_every_period_is_within_five_percent(spark, sf001):
    staged = commerce.staged(spark, sf001)
    base = buyers(commerce.build_fact(spark, sf001), staged.customers).where("person IS NOT NULL")
    seen = defaultdict(lambda: defaultdict(set))
    for row in base.select("customer_state", "month", "person").distinct().collect():
        seen[row["customer_state"]][row["month"]].add(row["person"])
    months = sorted({month for by_month in seen.values() for month in by_month})
    exact = {}
    for state, by_month in seen.items():
        for i, first in enumerate(months):
            persons = set()
            for last in months[i:]:
                persons |= by_month.get(last, set())
                if persons:
                    exact[state, first, last] = len(persons)
    found = {tuple(row)[:3]: row[3] for row in warehouse_jobs.buyers_any_period(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - count) <= 0.05 * count for key, count in exact.items())
