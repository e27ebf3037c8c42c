"""KPIs on items: lines are summed per store, item and day once, and every check reads those sums."""

from datetime import date
from decimal import Decimal

import pytest

from shelfscope.operators import kpis


@pytest.fixture
def tables(spark, tmp_path):
    # One item sold on eight days, with nothing from 9 January to 2 February; one line was free.
    days = [date(2024, 1, d) for d in range(2, 9)] + [date(2024, 2, 3)]
    made = {
        "tx": ([(f"t{i}", d, "s1", f"c{i}", True, "CARD", Decimal("10.00"), "COMPLETED") for i, d in enumerate(days)],
               "transaction_id string, transaction_date date, store_id string, customer_id string, loyalty_card boolean, payment_method string, total_amount decimal(18,2), status string"),
        "items": ([(f"l{i}", f"t{i}", "i1", 2, Decimal("5.00"), False) for i in range(8)] + [("l8", "t0", "i1", 1, Decimal("0.00"), False)],
                  "transaction_item_id string, transaction_id string, item_id string, quantity long, unit_price decimal(18,2), was_on_promo boolean"),
        "stores": ([("s1", "EXPRESS", 100, date(2020, 1, 1))], "store_id string, format string, size_sqm int, opening_date date"),
        "products": ([("i1", "v1", "Food", Decimal("2.00"))], "item_id string, vendor_id string, category string, cost decimal(18,2)"),
        "vendors": ([("v1",)], "vendor_id string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
    return {name: spark.read.parquet(str(tmp_path / name)) for name in made}


def test_guardrails_join_lines_to_tickets_once(tables):
    found = kpis.kpi_guardrails(**tables)
    assert not [f for f in found.inputFiles() if "/items/" in f]
