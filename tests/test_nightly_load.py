"""The nightly load against a plain version that goes through the landing rows run by run."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shelfscope.operators import loads, nightly
from shelfscope.sources.tables import SCHEMAS
from tests import plain

UTC = dt.timezone.utc
START = dt.datetime(2025, 6, 1, 9, tzinfo=UTC)


def hours(n):
    return START + dt.timedelta(hours=n)


def header(ticket, loaded, amount, status="COMPLETED", file="a", sold=None, store="S1"):
    sold = sold or loaded
    return ticket, f"{sold:%Y-%m-%d}", store, None, "False", "CASH", amount, status, sold, loaded, file


def line(number, ticket, loaded, quantity, price, file="a"):
    return f"{ticket}-{number}", ticket, f"I{number}", quantity, price, "False", loaded, file


def made_up_feed():
    """Late, repeated, repaired and returned rows of about 150 tickets over six days; day three's lines come a day late."""
    dice, heads, lines = random.Random(3), [], []
    for number in range(150):
        ticket, sold = f"N{number:03}", hours(dice.uniform(0, 140))
        loaded = sold + dt.timedelta(hours=dice.choice([1, 1, 1, 20, 70]))
        prices = [dice.randint(100, 2000) for _ in range(dice.randint(1, 4))]
        amount = f"{sum(prices) / 50:.2f}"
        heads.append(header(ticket, loaded, dice.choice([amount, f" {amount}"]), sold=sold))
        arrive = loaded + dt.timedelta(hours=26 if 48 <= (loaded - START).total_seconds() / 3600 < 60 else 0)
        for at, price in enumerate(prices):
            if dice.random() < 0.1:  # repaired an hour later
                lines.append(line(at, ticket, arrive - dt.timedelta(hours=1), "N/A", f"{price / 100:.2f}"))
            lines.append(line(at, ticket, arrive, " 2", f"{price / 100:.2f}"))
        if dice.random() < 0.2:
            heads.append(header(ticket, loaded + dt.timedelta(hours=dice.uniform(1, 90)), amount, "RETURNED", "b", sold))
        if dice.random() < 0.1:
            heads.append(header(f"BAD{number}", loaded, "N/A"))
            lines.append(line(0, f"BAD{number}", loaded, "1", "5.00"))
    heads += [header(f"T{n:06}", hours(30 + 20 * n), "9.00", "RETURNED", sold=hours(-200)) for n in range(5)]
    return heads, lines + lines[:40]


def plain_load(extract, heads, lines):
    """Rows of the ledger, and the state of all tickets and lines after the last run."""
    tickets, stored_lines, runs, passed = {t: "COMPLETED" for t in extract}, {}, [], None
    loaded = [h[9] for h in heads]
    run = dt.datetime.combine(min(loaded).date(), dt.time(2, 30), UTC)
    while run <= min(loaded):
        run += dt.timedelta(days=1)
    while True:
        since = START - dt.timedelta(days=99) if passed is None else min(run - dt.timedelta(hours=48), passed)
        batch = {}
        for h in sorted((h for h in heads if since <= h[9] < run and h[6] != "N/A"), key=lambda h: (h[9], h[10])):
            batch[h[0]] = h
        newest = {}
        for x in sorted((x for x in lines if x[6] < run and x[3] != "N/A"), key=lambda x: (x[6], x[7])):
            newest[x[0]] = x
        counted = {t for t, h in batch.items() if t not in extract and h[7] == "COMPLETED"}
        head_gmv = sum(Decimal(batch[t][6].strip()) for t in counted)
        line_gmv = sum(int(x[3]) * Decimal(x[4]) for x in newest.values() if x[1] in counted)
        diff = 100 * abs(float(line_gmv - head_gmv)) / float(head_gmv) if head_gmv else 0.0
        new = sum(t not in tickets for t in batch)
        runs.append((run, len(batch), head_gmv, line_gmv, diff, diff <= 0.01, *((new, len(batch) - new) if diff <= 0.01 else (0, 0))))
        if diff <= 0.01:
            tickets |= {t: h[7] for t, h in batch.items()}
            stored_lines = {x: v for x, v in newest.items() if v[1] in tickets}
            passed = run
        if run > max(loaded):
            return runs, tickets, stored_lines
        run += dt.timedelta(days=1)


@pytest.fixture
def case(spark):
    extract = [plain.Ticket(n, dt.date(2025, 5, 20 + n), "S1", 10) for n in range(8)]
    heads, lines = made_up_feed()
    tables = (
        plain.tickets(spark, extract),
        spark.createDataFrame([(f"old{t.id}", t.id, "I1", 1, Decimal(10), False) for t in extract], plain.LINE),
        spark.createDataFrame(heads, SCHEMAS["ticket_feed"]),
        spark.createDataFrame(lines, SCHEMAS["ticket_item_feed"]),
    )
    return tables, plain_load({t.id for t in extract}, heads, lines)


def state(spark, root):
    heads = {r.transaction_id: r.status for r in loads.table_rows(spark, f"{root}/transactions").collect()}
    return heads, {r.transaction_item_id for r in spark.read.parquet(f"{root}/transaction_items").collect()}


def test_equals_the_plain_version(spark, case, tmp_path, monkeypatch):
    """Also when one run stops between writing the headers and the lines, and everything is done again."""
    tables, (runs, tickets, lines) = case
    root = str(tmp_path)
    with monkeypatch.context() as broken:
        broken.setattr(nightly, "merge_lines", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_sales_load(*tables, root)
    found = sorted(nightly.nightly_sales_load(*tables, root).collect())
    assert [r.passed for r in found].count(False) >= 1 and found[-1].passed
    micros = lambda rows: [(r[0].timestamp(), *r[1:]) for r in rows]
    plain.same_rows(micros(found), micros(runs), 1)
    assert state(spark, root) == (tickets, {f"oldT{n:06}" for n in range(8)} | set(lines))

    before = state(spark, root)
    assert sorted(nightly.nightly_sales_load(*tables, root).collect()) == found and state(spark, root) == before
    stopped = [r.run_at for r in found if not r.passed]
    assert sorted(r.run_at for r in spark.read.option("recursiveFileLookup", True).parquet(f"{root}/alerts").collect()) == stopped
    for kind, key, bad in (("headers", "transaction_id", {h[0] for h in made_up_feed()[0] if h[6] == "N/A"}), ("lines", "transaction_item_id", {x[0] for x in made_up_feed()[1] if x[3] == "N/A"})):
        rejected = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/quarantine/{kind}").collect()
        assert {r[key] for r in rejected} == bad and all(r.reason for r in rejected)


def test_ids_of_the_whole_table_are_read_once_for_several_runs(spark, tmp_path, monkeypatch):
    """A ticket of the first night is known to the third run, though only the first run looks tickets up in the table."""
    rows = [header("A", hours(1), "5.00"), header("B", hours(25), "5.00"), header("A", hours(49), "5.00", "RETURNED", "b")]
    lines = [line(0, "A", hours(1), "1", "5.00"), line(0, "B", hours(25), "1", "5.00")]
    tables = (
        plain.tickets(spark, [plain.Ticket(0, dt.date(2025, 5, 20), "S1", 10)]),
        spark.createDataFrame([("old", "T000000", "I1", 1, Decimal(10), False)], plain.LINE),
        spark.createDataFrame(rows, SCHEMAS["ticket_feed"]),
        spark.createDataFrame(lines, SCHEMAS["ticket_item_feed"]),
    )
    read, table = [], loads.header_table
    monkeypatch.setattr(loads, "header_table", lambda *a: read.append(a) or table(*a))
    runs = sorted(nightly.nightly_sales_load(*tables, str(tmp_path)).collect())
    assert [(r.passed, r.inserted, r.updated) for r in runs] == [(True, 1, 0), (True, 1, 1), (True, 0, 2)]
    assert len(read) == 1 + len(runs)  # one search, and one merge per run
    assert state(spark, str(tmp_path)) == ({"T000000": "COMPLETED", "A": "RETURNED", "B": "COMPLETED"}, {"old", "A-0", "B-0"})


def test_months_are_replaced_by_rows_of_the_same_table(spark, tmp_path):
    """March moves to April, one undated row to May; June is not touched."""
    path = str(tmp_path / "table")
    month = lambda n: dt.date(2025, n, 1)
    loads.write_months(spark.createDataFrame([("a", month(3)), ("b", month(4)), ("c", None), ("d", month(6))], "id string, sale_month date"), path)
    stored = spark.read.schema("id string, sale_month date").parquet(path)
    moved = stored.filter("id <> 'd'").selectExpr("id", "case when id = 'c' then date'2025-05-01' else date'2025-04-01' end as sale_month")
    loads.replace_months(moved, path, [month(3), month(4), None])
    found = spark.read.schema("id string, sale_month date").parquet(path).collect()
    assert sorted(map(tuple, found)) == [("a", month(4)), ("b", month(4)), ("c", month(5)), ("d", month(6))]


def test_no_landing_rows(spark, tmp_path, case):
    tables, _ = case
    assert nightly.nightly_sales_load(*tables[:2], tables[2].limit(0), tables[3], str(tmp_path)).count() == 0
