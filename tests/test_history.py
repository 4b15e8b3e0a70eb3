"""Price periods and backtests against plain Python over the same objects; all prices are made up for the test."""

import datetime as dt
import random

import pytest

from builders import T0, body, key, one_scope, unit
from floorline.plans.floor_run import FloorRun
from floorline.plans.history import floor_backtest, floor_price_history


def day(n):
    return T0 + dt.timedelta(days=n)


def run_of(spark, objects, n_units=2):
    """objects: (day, records or text); later objects have larger keys."""
    texts = {key(f"2026-03-{i:02d}"): text if isinstance(text, str) else body(*text) for i, (_, text) in enumerate(objects)}
    times = {k: day(at) for k, (at, _) in zip(texts, objects)}
    return FloorRun(one_scope(spark, texts, [unit(1, f"u{i}", f"managed_{i + 2}", pos=i) for i in range(n_units)], times=times))


def periods(run):
    return sorted((r.slot, r.country, r.cpm, (r.valid_from - T0).days, r.valid_to and (r.valid_to - T0).days) for r in floor_price_history(run).collect())


def test_price_periods(spark):
    objects = [
        (0, [("us", [0.001, 0.002]), ("de", [0.005])]),
        (1, [("us", [0.001, 0.003]), ("de", [0.005])]),  # us goes on in slot 0 and changes in slot 1
        (2, "[]"),  # unusable: changes nothing
        (3, [("us", [0.0010001])]),  # the same text; de leaves slot 0; slot 1 isn't priced and keeps us
        (4, [("us", [0.001]), ("de", [0.005])]),  # de returns
        (4, [("us", [0.009]), ("de", [0.009])]),  # uploaded at the same time under a larger key
    ]
    assert periods(run_of(spark, objects)) == [
        (0, "de", "5.00", 0, 3),
        (0, "de", "5.00", 4, None),
        (0, "us", "1.00", 0, None),
        (1, "us", "2.00", 0, 1),
        (1, "us", "3.00", 1, None),
    ]


def random_objects(seed):
    rng = random.Random(seed)
    price = lambda: rng.choice([None, 0.001, 0.002, 0.003, 0.6])
    record = lambda: (rng.choice(["us", "de", "US", " "]), [price() for _ in range(rng.randint(1, 5))] + [0.004] * rng.randint(0, 1))
    return [(rng.randint(0, 9), "{" if rng.random() < 0.2 else [record() for _ in range(rng.randint(1, 5))]) for _ in range(12)]


def plain_ladders(records):
    """Each country's prices: its records by (p10, ..., p90), missing last, flattened."""
    rows = {}
    for country, values in records:
        if country.strip():
            cpm = [None if v is None else 400.0 if v * 1000 > 500 else v * 1000 for v in values + [None] * (9 - len(values))]
            rows.setdefault(country, []).append(cpm)
    return {c: [v for row in sorted(r, key=lambda row: [(v is None, v or 0) for v in row]) for v in row if v is not None] for c, r in rows.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_both_match_plain_python(spark, seed):
    objects = random_objects(seed)
    run = run_of(spark, objects, n_units=7)
    # Periods: replay the uploads one after another.
    first = {}
    for i, (at, records) in enumerate(objects):
        first.setdefault(at, records)
    open_, want = {}, []
    for at, records in sorted(first.items()):
        ladders = {} if records == "{" else plain_ladders(records)
        for slot in range(7):
            new = {c: f"{prices[slot]:.2f}" for c, prices in ladders.items() if len(prices) > slot}
            if new:
                old = open_.setdefault(slot, {})
                for c in [c for c in old if old[c][0] != new.get(c)]:
                    cpm, since = old.pop(c)
                    want.append((slot, c, cpm, since, at))
                for c in new:
                    old.setdefault(c, (new[c], at))
    want += [(slot, c, cpm, since, None) for slot, prices in open_.items() for c, (cpm, since) in prices.items()]
    assert periods(run) == sorted(want, key=lambda p: p) and len(want) > 20
    # Backtest: every floor against every value.
    usable = [plain_ladders(r) for _, _, r in sorted(((at, -i, r) for i, (at, r) in enumerate(objects)), key=lambda o: o[:2]) if r != "{"]
    counts = {}
    for ladders, following in zip(usable, usable[1:]):
        for country, prices in ladders.items():
            values = following.get(country, [])
            for slot, floor in enumerate(prices[:7]):
                row = counts.setdefault(slot, [0, 0, 0, 0])
                for i, n in enumerate((1, not values, len(values), sum(v >= floor for v in values))):
                    row[i] += n
    got = {r.slot: r for r in floor_backtest(run).collect()}
    assert {slot: [r.n_floors, r.n_unmatched, r.n_values, r.n_reached] for slot, r in got.items()} == counts
    assert all(r.share_reached == (r.n_reached / r.n_values if r.n_values else None) for r in got.values())
