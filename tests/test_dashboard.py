"""The weekly cube against a plain version that recounts every choice of the filters."""

import datetime as dt
import random
from itertools import product

from shelfscope.operators.dashboard import dashboard_weekly_cube, kpi_period_report
from tests import plain

MONDAY = dt.date(2024, 12, 23)


def figures(tickets, stores):
    valid = [t for t in tickets if t.valid]
    gmv = sum(t.amount for t in valid)
    sized = {t.store for t in valid if (stores[t.store].size or 0) > 0}
    area = sum(stores[s].size for s in sized)
    return {
        "gmv": gmv,
        "avg_ticket": float(gmv) / len(valid),
        "gmv_per_sqm": float(sum(t.amount for t in valid if t.store in sized)) / area if area else None,
        "loyalty_pct": 100 * sum(t.card is True for t in tickets) / len(tickets),
        "loyal_customers": len({t.customer for t in valid if t.card and (t.customer or "").strip()}),
    }


def plain_cube(tickets, stores):
    cube = {}
    for week, form, country in product(
        {t.day - dt.timedelta(days=t.day.weekday()) for t in tickets}, [*{s.format for s in stores.values()}, "ALL"], [*{s.country for s in stores.values()}, "ALL"]
    ):
        chosen = [
            t for t in tickets
            if t.store in stores and t.day - dt.timedelta(days=t.day.weekday()) == week
            and form in ("ALL", stores[t.store].format) and country in ("ALL", stores[t.store].country)
        ]
        if any(t.valid for t in chosen):
            cube[week, form, country] = figures(chosen, stores)
    for (week, *choice), now in cube.items():
        last = cube.get((week - dt.timedelta(days=7), *choice), {})
        change = lambda c: None if None in (now[c], last.get(c)) else float(now[c]) - float(last[c])
        changes = [None if change(c) is None else 100 * change(c) / float(last[c]) for c in ("gmv", "avg_ticket", "gmv_per_sqm")]
        yield (week, *choice, *now.values(), *changes, change("loyalty_pct"))


def test_every_choice_of_filters(spark):
    """Customers shop in several countries, a store has no size, one is unknown, and some weeks are missing."""
    dice = random.Random(1)
    names = [f"S{n}" for n in range(6)]
    stores = {s: plain.Store(s, dice.choice(["CR", "GT"]), dice.choice(["EXPRESS", "DESCUENTO"]), size) for s, size in zip(names, [100, 250, None, 0, 70, 900])}
    stores["S2"].country, stores["S2"].format = "NI", "HIPERMERCADO"
    rows = plain.random_tickets(dice, [*names, "unknown"], MONDAY, 35, 1200)
    rows = [t for t in rows if not (MONDAY + dt.timedelta(days=14) <= t.day < MONDAY + dt.timedelta(days=21) and t.store in ("S0", "S4"))]
    found = dashboard_weekly_cube(plain.tickets(spark, rows), plain.stores(spark, list(stores.values())))
    plain.same_rows(found.collect(), plain_cube(rows, stores), 3)


def test_a_customer_in_two_countries_counts_once(spark):
    stores = [plain.Store("A", "CR"), plain.Store("B", "GT")]
    rows = [plain.Ticket(n, MONDAY, store, 10, customer="C1", card=True) for n, store in enumerate("AB")]
    found = dashboard_weekly_cube(plain.tickets(spark, rows), plain.stores(spark, stores)).collect()
    assert {(r.format, r.country): r.loyal_customers for r in found} == dict.fromkeys(product(["EXPRESS", "ALL"], ["CR", "GT", "ALL"]), 1)


def test_no_tickets(spark):
    assert dashboard_weekly_cube(plain.tickets(spark, []), plain.stores(spark, [plain.Store("A")])).count() == 0


def months_later(day, n):
    return dt.date(day.year + (day.month - 1 + n) // 12, (day.month - 1 + n) % 12 + 1, 1)


def test_store_periods(spark):
    """Two years of tickets; one store opens on the last day that still counts, one a day later, and one is closed for months."""
    dice, first = random.Random(4), dt.date(2023, 11, 5)
    stores = {s.id: s for s in (plain.Store("A"), plain.Store("B", size=None, opened=dt.date(2023, 12, 1)), plain.Store("C", opened=dt.date(2023, 12, 2)), plain.Store("D"))}
    tickets = [t for t in plain.random_tickets(dice, [*stores, "unknown"], first, 560, 4000) if t.store != "D" or t.day.month not in (2, 3, 4)]
    last = max(t.day for t in tickets if t.status == "COMPLETED")
    start = {
        "WEEK": lambda d: d - dt.timedelta(days=d.weekday()), "MONTH": lambda d: d.replace(day=1), "QUARTER": lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1),
    }
    groups = {}
    for t in tickets:
        for grain in start:
            groups.setdefault((grain, start[grain](t.day), t.store), []).append(t)
    gmv = {key: sum(t.amount for t in rows if t.valid) for key, rows in groups.items()}
    share = {key: 100 * sum(t.card is True for t in rows) / len(rows) for key, rows in groups.items()}
    wanted = []
    for (grain, day, store), rows in groups.items():
        if store not in stores:
            continue
        now, growth = gmv[grain, day, store], None
        step = {"MONTH": 1, "QUARTER": 3}.get(grain)
        if step:
            old = gmv.get((grain, months_later(day, -12), store), 0)
            if now and old and months_later(day, step) - dt.timedelta(days=1) <= last and stores[store].opened <= months_later(day, -13):
                growth = 100 * float(now - old) / float(old)
        before = share.get((grain, months_later(day, -step) if step else day - dt.timedelta(days=7), store))
        change = None if before is None else share[grain, day, store] - before
        area = stores[store].size
        wanted.append((grain, day, store, now, float(now) / area if area else None, growth, len(rows), share[grain, day, store], change, grain == "WEEK" and change is not None and change < -5))
    found = kpi_period_report(plain.tickets(spark, tickets), plain.stores(spark, list(stores.values()))).collect()
    plain.same_rows(found, wanted, 3)
    assert {r.store_id for r in found if r.comp_growth_pct is not None and r.period_start == dt.date(2025, 1, 1)} == {"A", "B", "D"}
