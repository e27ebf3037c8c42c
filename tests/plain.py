"""Helpers for plain Python versions of reports over rows that a test builds."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

TICKET = "transaction_id string, transaction_date date, store_id string, customer_id string, loyalty_card boolean, payment_method string, total_amount decimal(18,2), status string"
LINE = "transaction_item_id string, transaction_id string, item_id string, quantity long, unit_price decimal(18,2), was_on_promo boolean"
STORE = "store_id string, store_name string, country string, city string, format string, size_sqm long, opening_date date, region string"


class Ticket:
    """One made-up ticket with the fields of the tickets table."""

    def __init__(self, number: int, day: dt.date, store: str, amount, status="COMPLETED", customer=None, card=False):
        self.id, self.day, self.store = f"T{number:06}", day, store
        self.amount, self.status, self.customer, self.card = Decimal(str(amount)), status, customer, card
        self.valid = status == "COMPLETED" and self.amount > 0

    def row(self) -> tuple:
        return self.id, self.day, self.store, self.customer, self.card, "CASH", self.amount, self.status


class Store:
    """One made-up store."""

    def __init__(self, name: str, country="CR", format="EXPRESS", size=100, opened=dt.date(2020, 1, 1)):
        self.id, self.country, self.format, self.size, self.opened = name, country, format, size, opened

    def row(self) -> tuple:
        return self.id, self.id, self.country, "", self.format, self.size, self.opened, ""


def tickets(spark, rows: list[Ticket]):
    return spark.createDataFrame([t.row() for t in rows], TICKET).repartition(3)


def stores(spark, rows: list[Store]):
    return spark.createDataFrame([s.row() for s in rows], STORE)


def random_tickets(dice: random.Random, names: list[str], first: dt.date, days: int, count: int) -> list[Ticket]:
    """Tickets of every kind: anonymous and loyal ones, blank ids, cards without an id, returns, zero and negative amounts."""
    found = []
    for number in range(count):
        amount = dice.choice([0, -5, *[dice.randint(1, 90_000) / 100] * 12])
        customer = dice.choice([None, "", " ", *[f"C{dice.randint(0, 60)}"] * 5])
        day = first + dt.timedelta(days=dice.randrange(days))
        found.append(Ticket(number, day, dice.choice(names), amount, dice.choice(["RETURNED", *["COMPLETED"] * 9]), customer, dice.choice([None, False, True, True])))
    return found


def same_rows(found, wanted, keys: int) -> None:
    """Rows are equal, numbers to nine digits; the first ``keys`` fields identify a row."""
    found, wanted = {tuple(r)[:keys]: tuple(r)[keys:] for r in found}, {tuple(r)[:keys]: tuple(r)[keys:] for r in wanted}
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        for got, want in zip(found[key], row, strict=True):
            close = got == want or (None not in (got, want) and not isinstance(want, (str, bool, dt.date)) and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9))
            assert close, f"{key}: {found[key]} instead of {row}"
