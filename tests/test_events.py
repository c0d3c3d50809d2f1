"""Strike events against a comparison of all pairs, on small made-up reports."""

from __future__ import annotations

import json
import random

from salvo.plans.events import strike_events

SILVER = (
    "source_file string, source_row_number long, weapon_model_key string, area_regions string, "
    "time_start string, time_end string, launched long, destroyed long"
)


def brute_force(rows):
    """Events by comparing every report with every other; times are texts of one layout."""
    group = list(range(len(rows)))

    def span(r):
        start = r[4] if len(r[4]) == 16 else None
        return start, max(start, r[5]) if start and len(r[5]) == 16 else start

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            (s1, e1), (s2, e2) = span(a), span(b)
            known = a[2] == b[2] and a[2] and not a[2].startswith("unknown")
            if known and set(json.loads(a[3])) & set(json.loads(b[3])) and s1 and s2 and s1 <= e2 and s2 <= e1:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    events = set()
    for g in set(group):
        mine = [r for r, of in zip(rows, group) if of == g]
        spans = [span(r) for r in mine]
        most = [max((r[k] for r in mine if r[k] is not None), default=None) for k in (6, 7)]
        first, last = (f"{t}:00" if t else None for t in (min(spans)[0], max(e or "" for _, e in spans)))
        areas = {area for r in mine for area in json.loads(r[3])}
        events.add((*min(r[:2] for r in mine), mine[0][2], len(mine), len(areas), first, last, *most))
    return events


def test_events_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for n in range(150):
        start, end = (f"2025-01-{rng.randint(1, 6):02d} {rng.randint(0, 23):02d}:{rng.choice(('00', '30'))}" for _ in "ab")
        end = rng.choice([start[:11] + "23:00", end, "", "n/a"])
        areas = json.dumps(rng.sample("ABCDE", rng.choice((0, 1, 1, 1, 2))))
        model = rng.choice(("lark", "bolt", "moth", "wasp", "", "unknown uav"))
        counts = [rng.choice((None, 1, 5, 9)) for _ in "ab"]
        rows.append((f"{n % 3}.csv", n, model, areas, rng.choice((start, start, start, "soon")), end, *counts))
    got = [tuple(r) for r in strike_events(spark.createDataFrame(rows, SILVER)).collect()]
    want = brute_force(rows)
    assert len(got) == len(want) and set(got) == want
    assert 20 < len(want) < 140 and sum(r[3] for r in got) == len(rows)


def test_no_reports_no_events(spark):
    assert strike_events(spark.createDataFrame([], SILVER)).count() == 0
