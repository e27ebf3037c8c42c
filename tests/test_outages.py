"""Outages and the alert log against a plain version that walks through each store's days."""

import datetime as dt
import random

from shelfscope.operators import monitoring
from tests import plain

FIRST = dt.date(2025, 1, 1)


def plain_outages(tickets, stores):
    done = [t for t in tickets if t.status == "COMPLETED"]
    start, end = min(t.day for t in done), max(t.day for t in done)
    alerts, outages = set(), []
    for s in stores:
        grid = [max(start, s.opened) + dt.timedelta(days=n) for n in range((end - max(start, s.opened)).days + 1)]
        counts = [sum(t.store == s.id and t.day == day for t in done) for day in grid]
        open_ = None
        for n, (day, count) in enumerate(zip(grid, counts)):
            mean = sum(counts[n - 30 : n]) / 30 if n >= 30 else None
            alert = mean is not None and count < 0.2 * mean
            if alert:
                alerts.add((s.id, day))
            if open_ and (alert or count == 0):
                open_.append((day, count))
            elif open_ := [(day, count)] if alert else None:
                outages.append((s.id, mean, open_))
    rows = []
    for store, mean, days in outages:
        count, size = sum(c for _, c in days), len(days)
        rows.append((store, days[0][0], days[-1][0], size, count, size * mean, size * mean - count, days[-1][0] == end))
    return alerts, rows


def case():
    """A short gap, a silence longer than the trailing window, weak days, a silence to the end, a store that opens late and one never open."""
    dice = random.Random(8)
    stores = [plain.Store(f"S{n}") for n in range(4)] + [plain.Store("new", opened=FIRST + dt.timedelta(days=60)), plain.Store("later", opened=FIRST + dt.timedelta(days=500))]
    silent = {"S0": range(40, 43), "S1": range(50, 95), "S2": range(110, 120), "new": range(95, 97)}
    tickets = []
    for s in stores[:5]:
        for n in range(120):
            if n not in silent.get(s.id, ()) and (s.id != "new" or n >= 60):
                tickets += [plain.Ticket(len(tickets) + i, FIRST + dt.timedelta(days=n), s.id, 5, dice.choice(["COMPLETED"] * 9 + ["RETURNED"])) for i in range(1 if s.id == "S3" and n in (70, 71, 90) else dice.randint(7, 12))]
    return tickets, stores


def test_outages_and_log(spark, tmp_path):
    tickets, stores = case()
    tables = plain.tickets(spark, tickets), plain.stores(spark, stores)
    alerts, outages = plain_outages(tickets, stores)
    assert len(outages) >= 5 and max(o[3] for o in outages) >= 45
    log = lambda: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/alerts").select("store_id", "day", "tickets").collect()))
    plain.same_rows(monitoring.store_outage_log(*tables, str(tmp_path)).collect(), outages, 2)
    first = log()
    assert {r[:2] for r in first} == alerts and len(first) == len(alerts)
    plain.same_rows(monitoring.store_outage_log(*tables, str(tmp_path)).collect(), outages, 2)
    assert log() == first


def test_log_grows_by_new_alerts_only(spark, tmp_path):
    """The first run sees the days up to an outage; the next one adds its later days and keeps the alerts sent before."""
    tickets, stores = case()
    stored = plain.stores(spark, stores)
    early = [t for t in tickets if t.day < FIRST + dt.timedelta(days=72)]
    late = [plain.Ticket(99_000 + n, FIRST + dt.timedelta(days=70), "S3", 5) for n in range(20)]  # lifts a day that has been reported
    for rows in (early, tickets + late):
        monitoring.store_outage_log(plain.tickets(spark, rows), stored, str(tmp_path))
    found = [(r.store_id, r.day) for r in spark.read.parquet(f"{tmp_path}/alerts").collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_outages(early, stores)[0] | plain_outages(tickets + late, stores)[0]
