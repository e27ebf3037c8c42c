"""Alerts on missing items and the list of lapsed customers against plain versions over made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from shelfscope.operators import cohorts
from tests import plain

FIRST = dt.date(2025, 1, 1)
PRODUCT = "item_id string, category string, vendor_id string"


def case(seed: int, days: int, count: int):
    """Tickets with up to four lines each, some repeated, some of items, stores or vendors that no table has."""
    dice = random.Random(seed)
    tickets = plain.random_tickets(dice, ["S0", "S1", "S2", "unknown"], FIRST, days, count)
    # S2 falls silent before the end.
    tickets = [t for t in tickets if t.store != "S2" or t.day < FIRST + dt.timedelta(days=days - 9)]
    lines = []
    for t in tickets:
        for _ in range(dice.randint(0, 4)):
            line = (f"L{len(lines)}", t.id, f"I{min(dice.randint(0, 14), dice.randint(0, 14))}", dice.randint(1, 3), Decimal(dice.choice([0, 150, 275, 999])) / 100, False)
            lines += [line] * dice.choice([1, 1, 1, 2])
    products = [(f"I{n}", f"cat{n % 4}", f"V{n % 3}") for n in range(13)]
    return tickets, lines, products, ["V0", "V1"]


def plain_lapsed(tickets, lines, products):
    mine = defaultdict(list)
    for t in tickets:
        if t.status == "COMPLETED" and t.card and t.customer and t.customer.strip():
            mine[t.customer].append(t)
    today = max(t.day for t in tickets if t.status == "COMPLETED")
    category, rows = {item: name for item, name, _ in products}, []
    for customer, own in mine.items():
        months = {t.day.replace(day=1) for t in own}
        month = min(months)
        after_next = (month + dt.timedelta(days=70)).replace(day=1) if month.month != 12 else dt.date(month.year + 1, 2, 1)
        if len(months) > 1 or after_next - dt.timedelta(days=1) > today:
            continue
        spent = defaultdict(Decimal)
        for _, ticket, item, quantity, price, _ in lines:
            if item in category and ticket in {t.id for t in own}:
                spent[category[item]] += quantity * price
        last = max(own, key=lambda t: (t.day, t.id))
        best = min(spent, key=lambda name: (-spent[name], name)) if spent else None
        rows.append((customer, month, len(own), sum(t.amount for t in own), last.day, last.store, (today - last.day).days, best))
    return rows


def test_lapsed_customers(spark):
    """Few tickets a customer, so that many come in one month only; the last day ends a month."""
    tickets, lines, products, _ = case(5, 90, 170)
    tickets.append(plain.Ticket(9_000, dt.date(2025, 3, 31), "S0", 5))
    for end in (dt.date(2025, 3, 31), dt.date(2025, 3, 30)):
        rows = [t for t in tickets if t.day <= end]
        wanted = plain_lapsed(rows, lines, products)
        found = cohorts.loyalty_reactivation_list(plain.tickets(spark, rows), spark.createDataFrame(lines, plain.LINE), spark.createDataFrame(products, PRODUCT))
        assert len(wanted) >= 3 and found.count() == len(wanted)
        plain.same_rows(found.collect(), wanted, 1)


def plain_value(tickets):
    day = max(t.day for t in tickets if t.status == "COMPLETED") + dt.timedelta(days=1)
    number = lambda d: d.year * 12 + d.month
    ended, mine = number(day) - 1, defaultdict(list)
    for t in tickets:
        if t.valid and t.card and t.customer and t.customer.strip() and number(t.day) <= ended:
            mine[t.customer].append(t)
    groups = defaultdict(list)
    for own in mine.values():
        first = min(t.day for t in own).replace(day=1)
        if number(first) < ended:
            groups[first, any(number(t.day) == number(first) + 1 for t in own)].append(own)
    for (first, back), members in groups.items():
        for offset in range(ended - number(first) + 1):
            spend = sum(t.amount for own in members for t in own if number(t.day) <= number(first) + offset)
            yield first, back, offset, len(members), spend, float(spend / len(members))


def test_value_since_joining(spark):
    """The last ticket falls on the last day of a month, then on the day before it."""
    tickets = [*case(7, 150, 400)[0], plain.Ticket(9_000, dt.date(2025, 5, 31), "S0", 5)]
    for end in (dt.date(2025, 5, 31), dt.date(2025, 5, 30)):
        rows = [t for t in tickets if t.day <= end]
        wanted = list(plain_value(rows))
        found = cohorts.loyalty_lifetime_value(plain.tickets(spark, rows)).collect()
        assert len(found) == len(wanted) > 10 and {w[1] for w in wanted} == {True, False}
        plain.same_rows(found, wanted, 3)
