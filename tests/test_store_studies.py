"""Store studies and basket pairs against plain versions over made-up tickets."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import median

import pytest

from shelfscope.operators import merchandise, store_studies
from tests import plain

FIRST = dt.date(2024, 10, 1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def case():
    dice = random.Random(11)
    names = [f"S{n:02}" for n in range(14)]
    stores = [plain.Store(s, format=dice.choice(["EXPRESS", "DESCUENTO"]), size=dice.choice([None, 0, 80, 80, 120, 300, 450])) for s in names] + [plain.Store("idle"), plain.Store("only", format="HIPERMERCADO")]
    tickets = plain.random_tickets(dice, [*names, "only", "unknown"], FIRST, 230, 5000)
    return tickets, stores


def percent_change(before, after):
    return None if None in (before, after) or not before else 100 * (float(after) - float(before)) / float(before)


def test_peer_benchmark(spark, case):
    """The last month has ended with the cutoff's day, and stores without sales, sizes or peers are among them."""
    tickets, stores = case
    month = dt.date(2025, 4, 1)
    tickets = [t for t in tickets if t.day < dt.date(2025, 4, 30)] + [plain.Ticket(99_999, dt.date(2025, 4, 30), "S01", 10)]
    bands, values = {}, {}
    for s in stores:
        sizes = [o.size for o in stores if o.format == s.format and (o.size or 0) > 0]
        bands[s.id] = "UNKNOWN" if not s.size else "SMALL" if s.size < median(sizes) else "LARGE"
        own = [t for t in tickets if t.store == s.id and t.day >= month]
        sold = [t.amount for t in own if t.valid]
        values[s.id, "gmv_per_sqm"] = float(sum(sold)) / s.size if sold and s.size else None
        values[s.id, "avg_ticket"] = float(sum(sold)) / len(sold) if sold else None
        values[s.id, "loyalty_pct"] = 100 * sum(t.card is True for t in own) / len(own) if own else None
    wanted = []
    for s in stores:
        for metric in ("gmv_per_sqm", "avg_ticket", "loyalty_pct"):
            value = values[s.id, metric]
            others = [values[o.id, metric] for o in stores if o.id != s.id and (o.format, bands[o.id]) == (s.format, bands[s.id]) and values[o.id, metric] is not None]
            rank = 100 * sum(o < value for o in others) / len(others) if others and value is not None else None
            wanted.append((s.id, metric, month, s.format, bands[s.id], value, len(others), median(others) if others else None, rank))
    found = store_studies.store_peer_benchmark(plain.tickets(spark, tickets), plain.stores(spark, stores)).collect()
    plain.same_rows(found, wanted, 2)
    assert {0, 3, 4} <= {r.peers for r in found}


def test_others_median_of_small_groups_and_ties(spark):
    dice = random.Random(2)
    rows = [(n, size, dice.choice([None, 1.0, 2.0, 2.0, 5.0])) for size in range(1, 9) for n in range(size)]
    found = store_studies.others_median(spark.createDataFrame(rows, "n int, g int, v double"), ["g"], "v")
    wanted = []
    for n, g, v in rows:
        others = [o for m, h, o in rows if h == g and m != n and o is not None]
        wanted.append((n, g, len(others), median(others) if others else None))
    plain.same_rows(found.select("n", "g", "peers", "peer_median").collect(), wanted, 2)


def test_remodel_impact(spark, case):
    tickets, stores = case
    dice = random.Random(5)
    snapshots, versions = [], {}
    for s in stores[:-2]:
        form, size = s.format, s.size
        for month in (dt.date(2024 + (9 + n) // 12, (9 + n) % 12 + 1, 1) for n in range(9)):
            if dice.random() < 0.15:
                size = dice.choice([None, 0, 200, 500])
            if dice.random() < 0.05:
                form = dice.choice(["EXPRESS", "DESCUENTO"])
            snapshots.append((s.id, month, s.id, form, size))
            known = versions.setdefault(s.id, [])
            if not known or known[-1][1:] != (form, size):
                known.append((month, form, size))
    for s in stores[-2:]:
        versions[s.id] = [(s.opened, s.format, s.size)]

    def gmv(store, first):
        return sum(t.amount for t in tickets if t.valid and t.store == store and first <= t.day < first + 90 * DAY)

    last, wanted = max(t.day for t in tickets if t.status == "COMPLETED"), []
    for store, known in versions.items():
        for (_, form_before, size_before), (day, form, size) in zip(known, known[1:]):
            peers = [
                o for o, other in versions.items()
                if o != store and [f for start, f, _ in other if start <= day][-1:] == [form] and not any(day - 90 * DAY <= start < day + 90 * DAY for start, _, _ in other)
            ]
            own = gmv(store, day - 90 * DAY), gmv(store, day)
            per = [float(g) / s if s else None for g, s in zip(own, (size_before, size))]
            around = [sum(gmv(p, d) for p in peers) for d in (day - 90 * DAY, day)]
            wanted.append((store, day, form_before, form, size_before, size, *own, *per, percent_change(*per), len(peers), percent_change(*around), day + 89 * DAY <= last))
    found = store_studies.store_remodel_impact(
        plain.tickets(spark, tickets), plain.stores(spark, stores), spark.createDataFrame(snapshots, "store_id string, snapshot_date date, store_name string, format string, size_sqm long")
    ).collect()
    assert len(wanted) > 8 and {r.complete for r in found} == {True, False} and any(r.peer_change_pct for r in found)
    plain.same_rows(found, wanted, 2)


def test_forecast(spark, case):
    """Rows and naive figures by hand; changes in the last four weeks leave the backtest's forecasts alone."""
    tickets, stores = case
    last = max(t.day for t in tickets if t.status == "COMPLETED")
    tickets = tickets + [plain.Ticket(80_000, last - 5 * DAY, "idle", 50)]
    run = lambda rows: store_studies.store_sales_forecast(plain.tickets(spark, rows), plain.stores(spark, stores)).collect()
    found = run(tickets)
    gmv = Counter()
    for t in tickets:
        if t.valid:
            gmv[t.store, t.day] += t.amount
    wanted = []
    for part, known in (("BACKTEST", last - 28 * DAY), ("FORECAST", last)):
        for s in stores:
            if any(store == s.id and day <= known for store, day in gmv):
                for n in range(1, 29):
                    wanted.append((part, s.id, known + n * DAY, gmv[s.id, known + n * DAY] if part == "BACKTEST" else None, gmv[s.id, known + n * DAY - (n + 6) // 7 * 7 * DAY]))
    plain.same_rows([tuple(r)[:5] for r in found], wanted, 3)
    assert all(r.predicted_gmv >= 0 for r in found) and {r.store_id for r in found if r.part == "BACKTEST"} == {s.id for s in stores} - {"idle"}
    changed = [t for t in tickets if t.day <= last - 28 * DAY] + [plain.Ticket(90_000, last, "S03", 1234)]
    predicted = lambda rows: {(r.store_id, r.day): r.predicted_gmv for r in rows if r.part == "BACKTEST"}
    assert predicted(run(changed[::-1])) == predicted(found)


def test_forecast_beats_the_last_week(spark, sf_small):
    from shelfscope.plans import jobs

    rows = [r for r in jobs.store_sales_forecast(spark, sf_small).collect() if r.part == "BACKTEST"]
    error = lambda c: sum((float(r[c]) - float(r.actual_gmv)) ** 2 for r in rows)
    assert error("predicted_gmv") <= 0.9 * error("naive_gmv")


def test_basket_affinity(spark):
    """Repeated lines, returned tickets, lines without quantity, baskets of one item and one very large basket."""
    dice = random.Random(4)
    tickets = plain.random_tickets(dice, ["S1"], FIRST, 5, 900)
    lines = [(t.id, f"{'é' if n > 20 else 'I'}{n}", dice.choice([0, 1, 1, 2])) for t in tickets for n in {int(dice.expovariate(0.15)) for _ in range(dice.randint(0, 6))}]
    lines += lines[:300] + [(tickets[7].id, f"rare{n}", 1) for n in range(400)] + [("unknown", "I1", 1), ("unknown", "I2", 1)]
    valid, baskets = {t.id for t in tickets if t.valid}, {}
    for ticket, item, quantity in lines:
        if ticket in valid and quantity > 0:
            baskets.setdefault(ticket, set()).add(item)
    n, single = len(baskets), Counter(i for b in baskets.values() for i in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    share = 0.01
    wanted = [(a, b, c, c / n, c / single[a], c / single[b], (c / n) / (single[a] / n * (single[b] / n))) for (a, b), c in pairs.items() if c / n >= share]
    items = spark.createDataFrame([(f"L{n}", t, i, q, 1, False) for n, (t, i, q) in enumerate(lines)], "transaction_item_id string, transaction_id string, item_id string, quantity long, unit_price long, was_on_promo boolean")
    found = merchandise.basket_affinity(plain.tickets(spark, tickets), items, share)
    assert len(wanted) > 50
    plain.same_rows(found.collect(), wanted, 2)
