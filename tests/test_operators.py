"""Hand-built cases for thresholds and formulas, with odd rows mixed in."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.stats import arm_moments, welch_table
from shelfscope.operators import (
    cohorts, experiments, governance, kpis, loads, merchandise, monitoring, quality, sales,
)
from shelfscope.sources.tables import SCHEMAS

D = dt.date


def tx_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transactions"])


def test_welch_known_values(spark):
    rows = [("C", float(x)) for x in range(1, 6)] + [("T", float(2 * x)) for x in range(1, 6)]
    df = spark.createDataFrame([("p", "CONTROL" if a == "C" else "TREATMENT", v) for a, v in rows], "promo_name string, variant string, v double")
    r = welch_table(arm_moments(df, ["promo_name"], "v"), ["promo_name"]).first()
    assert r.t_stat == pytest.approx(1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    assert r.cohens_d == pytest.approx(1.2, abs=1e-9)
    assert r.ci_low == pytest.approx(3 - 1.96 * 1.5811388, abs=1e-6)


def test_welch_swapping_arms_negates_t_keeps_p(spark):
    vals = [("CONTROL", 3.0), ("CONTROL", 5.0), ("CONTROL", 4.5), ("TREATMENT", 1.0), ("TREATMENT", 2.5), ("TREATMENT", 2.0)]
    a = spark.createDataFrame([("p", v, x) for v, x in vals], "promo_name string, variant string, v double")
    b = a.withColumn("variant", F.when(F.col("variant") == "CONTROL", "TREATMENT").otherwise("CONTROL"))
    ra = welch_table(arm_moments(a, ["promo_name"], "v"), ["promo_name"]).first()
    rb = welch_table(arm_moments(b, ["promo_name"], "v"), ["promo_name"]).first()
    assert ra.t_stat == pytest.approx(-rb.t_stat)
    assert ra.p_value == pytest.approx(rb.p_value)


def test_welch_single_value_arm_is_null(spark):
    df = spark.createDataFrame([("p", "CONTROL", 1.0), ("p", "TREATMENT", 2.0), ("p", "TREATMENT", 3.0)], "promo_name string, variant string, v double")
    r = welch_table(arm_moments(df, ["promo_name"], "v"), ["promo_name"]).first()
    assert r.t_stat is None and r.p_value is None and r.cohens_d is None


def test_power_known_values(spark):
    df = spark.createDataFrame([("p", 5, 5, 1.2)], "promo_name string, n_control bigint, n_treatment bigint, cohens_d double")
    r = experiments.ab_power(df).first()
    assert r.power == pytest.approx(0.4751, abs=1e-4)
    assert r.stores_needed == 11
    assert r.underpowered


def test_reach_rollup_counts_a_customer_once_per_region(spark):
    # C1 buys in two stores of one region and in two months of one quarter; C2
    # buys in an unknown store; a blank id and an off-card ticket do not count.
    rows = [
        ("T1", D(2024, 1, 5), "S1", "C1", True, "CARD", Decimal("10.00"), "COMPLETED"),
        ("T2", D(2024, 2, 5), "S2", "C1", True, "CARD", Decimal("12.00"), "COMPLETED"),
        ("T3", D(2024, 2, 9), "S2", "C3", True, "CASH", Decimal("0.00"), "COMPLETED"),
        ("T4", D(2024, 2, 9), "S2", " ", True, "CASH", Decimal("5.00"), "COMPLETED"),
        ("T5", D(2024, 2, 9), "S2", "C4", False, "CASH", Decimal("5.00"), "COMPLETED"),
        ("T6", D(2024, 3, 1), "S1", "C5", True, "CASH", Decimal("5.00"), "RETURNED"),
        ("T7", D(2024, 4, 2), "S9", "C2", True, "CASH", Decimal("5.00"), "COMPLETED"),
        ("T7", D(2024, 4, 2), "S9", "C2", True, "CASH", Decimal("5.00"), "COMPLETED"),
    ]
    stores = spark.createDataFrame(
        [
            ("S1", "a", "ES", "x", "express", 100, D(2020, 1, 1), "North"),
            ("S2", "b", "ES", "y", "express", 100, D(2020, 1, 1), "North"),
            ("S2", "b", "ES", "y", "express", 100, D(2020, 1, 1), "South"),
        ],
        SCHEMAS["stores"],
    )
    got = cohorts.reach_rollup_by_region(cohorts.reach_sketches(tx_rows(spark, rows)), stores)
    assert sorted((r.region or "", r.quarter, r.stores, r.tickets, r.customers) for r in got.collect()) == [
        ("", D(2024, 4, 1), 1, 2, 1),
        ("North", D(2024, 1, 1), 2, 3, 2),
    ]


def _june(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc)


def test_feed_arrival_lag_example(spark):
    at = _june
    feed = [
        # N1: first row 1 h late (tie on load time broken by the smaller file), returned 3 days after the sale
        ("N1", "S1", "COMPLETED", at(1, 10), at(1, 11), "b"),
        ("N1", "S2", "COMPLETED", at(1, 10), at(1, 11), "a"),
        ("N1", "S1", "RETURNED", at(1, 10), at(4, 10), "c"),
        ("N1", "S1", "COMPLETED", at(1, 10), at(5, 10), "d"),
        # N2: first row 30 h late, a NULL status a day later counts as a change within the lookback
        ("N2", "S1", "COMPLETED", at(2, 0), at(3, 6), "e"),
        ("N2", "S1", None, at(2, 0), at(3, 20), "f"),
        # E1 is already in the header table: its rows count, the ticket does not
        ("E1", "S1", "RETURNED", at(1, 0), at(7, 0), "g"),
        # a row without a store
        ("N3", None, "COMPLETED", at(3, 0), at(3, 1), "h"),
    ]
    schema = "transaction_id string, store_id string, status string, sold_at timestamp, _loaded_at timestamp, _source_file string"
    tx = tx_rows(spark, [("E1", D(2025, 5, 31), "S1", None, False, "CASH", Decimal("5.00"), "COMPLETED")])
    got = {r.store_id: r for r in monitoring.feed_arrival_lag(spark.createDataFrame(feed, schema), tx).collect()}
    s1, s2, none = got["S1"], got["S2"], got[None]
    assert (s1.rows, s1.rows_on_time, s1.rows_in_lookback, s1.max_lag_hours) == (6, 1, 3, 144.0)
    assert (s1.new_tickets, s1.first_on_time, s1.status_changes, s1.changes_after_lookback) == (1, 0, 1, 0)
    assert (s2.rows, s2.new_tickets, s2.first_on_time, s2.status_changes, s2.changes_after_lookback) == (1, 1, 1, 1, 1)
    assert (none.rows, none.new_tickets, none.first_on_time) == (1, 1, 1)


def _overlaps_brute(rows):
    """All pairs of a store's rows whose intervals meet, earlier row first, by plain Python loops."""
    def key(r):
        return tuple((v is not None, v) for v in (r[3], r[4], r[1], r[2], r[5]))
    out = []
    by_store = {}
    for r in rows:
        if r[0] is not None:
            by_store.setdefault(r[0], []).append(r)
    for store, rs in by_store.items():
        rs = sorted(rs, key=key)
        for i in range(len(rs)):
            for j in range(i + 1, len(rs)):
                a, b = rs[i], rs[j]
                if None in (a[3], a[4], b[3], b[4]) or not (a[3] <= b[4] and b[3] <= a[4]):
                    continue
                same = None if a[1] is None or b[1] is None else a[1] == b[1]
                out.append((store, a[1], a[2], a[3], a[4], b[1], b[2], b[3], b[4], same))
    return sorted(out, key=repr)


def test_assignment_overlaps_against_brute_force(spark):
    rng = random.Random(7)
    base = D(2024, 1, 1)
    rows = []
    for _ in range(160):
        store = rng.choice(["S1", "S1", "S1", "S2", "S3", None])
        start = base + dt.timedelta(days=rng.randrange(0, 200))
        end = start + dt.timedelta(days=rng.randrange(-5, 90))  # some intervals are inverted
        if rng.random() < 0.05:
            start = None
        rows.append((store, rng.choice(["P1", "P2", None]), rng.choice(["A", "B"]), start, end, rng.choice(["X", "Y"])))
    rows += [rows[0], rows[0], rows[1]]  # identical rows are distinct rows
    df = spark.createDataFrame(rows, SCHEMAS["store_promotions"])
    got = sorted((tuple(r) for r in quality.assignment_overlaps(df).collect()), key=repr)
    assert got == _overlaps_brute(rows)


def test_region_rollup_counts_each_area_once(spark):
    jan = D(2024, 1, 5)
    rows = [
        ("T1", jan, "S1", None, True, "CARD", Decimal("100.00"), "COMPLETED"),
        ("T2", jan, "S1", None, None, "CASH", Decimal("50.00"), "COMPLETED"),
        ("T3", jan, "S2", None, False, "CASH", Decimal("30.00"), "COMPLETED"),
        ("T4", jan, "S3", None, True, "CASH", Decimal("20.00"), "RETURNED"),
        ("T5", jan, "S9", None, True, "CASH", Decimal("70.00"), "COMPLETED"),
    ]
    stores = spark.createDataFrame(
        [
            ("S1", "a", "ES", "x", "express", 100, D(2020, 1, 1), "North"),
            ("S1", "a", "ES", "x", "express", 100, D(2020, 1, 1), "South"),
            ("S2", "b", "ES", "y", "express", 0, D(2020, 1, 1), "North"),
            ("S3", "c", "ES", "z", "express", 400, D(2020, 1, 1), "North"),
        ],
        SCHEMAS["stores"],
    )
    (r,) = kpis.kpi_region_rollup(tx_rows(spark, rows), stores).collect()
    # S1 and S2 sell; S2 has no area; S3 only has a return; S9 is unknown.
    assert (r.region, r.month, r.selling_stores, float(r.gmv), r.area_sqm) == ("North", D(2024, 1, 1), 2, 180.0, 100)
    assert r.gmv_per_sqm == 1.5 and r.valid_tickets == 3 and r.avg_ticket == 60.0
    assert (r.tickets, r.card_tickets, r.penetration_pct) == (4, 2, 50.0)


def test_windows_of_an_empty_ticket_table_are_empty(spark):
    tx = tx_rows(spark, [])
    stores = spark.createDataFrame([("S1", "a", "ES", "x", "express", 100, D(2020, 1, 1), "North")], SCHEMAS["stores"])
    promos = spark.createDataFrame([], SCHEMAS["store_promotions"])
    assert sales.comp_sales(tx, stores).count() == 0
    assert sales.reporting_periods(tx).first().cutoff is None
    assert experiments.store_week_panel(tx, promos.select("promo_name", "store_id", "variant", "start_date", "end_date")).count() == 0


def test_basket_size_distribution_example(spark):
    jan = D(2024, 1, 5)
    tx = tx_rows(spark, [
        ("T1", jan, "S1", None, False, "CASH", Decimal("10.00"), "COMPLETED"),
        ("T2", jan, "S1", None, False, "CASH", Decimal("10.00"), "COMPLETED"),
        ("T3", jan, "S1", None, False, "CASH", Decimal("10.00"), "RETURNED"),
        ("T4", jan, "S9", None, False, "CASH", Decimal("10.00"), "COMPLETED"),
    ])
    items = spark.createDataFrame(
        [("L1", "T1", "I1", 2, Decimal("5.00"), False), ("L1", "T1", "I1", 2, Decimal("5.00"), False),
         ("L3", "T3", "I1", 9, Decimal("5.00"), False), ("L4", "T4", "I2", 1, Decimal("5.00"), False)],
        SCHEMAS["transaction_items"],
    )
    stores = spark.createDataFrame([("S1", "a", "ES", "x", "express", 100, D(2020, 1, 1), "North")], SCHEMAS["stores"])
    got = sorted(
        (r.format or "", r.measure, r.value, r.tickets, r.share_pct)
        for r in merchandise.basket_size_distribution(items, tx, stores).collect()
    )
    # T1 has a repeated line (2 lines, 4 units); T2 has none; the returned T3 is out; T4's store is unknown.
    assert got == [
        ("", "lines", 1, 1, 100.0), ("", "units", 1, 1, 100.0),
        ("express", "lines", 0, 1, 50.0), ("express", "lines", 2, 1, 50.0),
        ("express", "units", 0, 1, 50.0), ("express", "units", 4, 1, 50.0),
    ]


def test_pareto_example(spark):
    rev = spark.createDataFrame([("a", Decimal(50)), ("b", Decimal(25)), ("c", Decimal(15)), ("d", Decimal(10))], "category string, revenue decimal(38,2)")
    rows = merchandise._pareto(rev, [], 80.0).orderBy("position").collect()
    assert [r.running_pct for r in rows] == pytest.approx([50, 75, 90, 100])
    assert [r.in_core for r in rows] == [True, True, False, False]
    assert [r.crosses_cut for r in rows] == [False, False, True, False]


def test_monitor_example(spark):
    base = [(f"T{i}-{k}", D(2024, 1, 1) + dt.timedelta(days=i), "S1", None, False, "CASH", Decimal("5.00"), "COMPLETED")
            for i in range(30) for k in range(10)]
    tail = [("U1", D(2024, 1, 31), "S1", None, False, "CASH", Decimal("5"), "COMPLETED"),
            ("U2", D(2024, 1, 31), "S1", None, False, "CASH", Decimal("5"), "COMPLETED"),
            ("U3", D(2024, 2, 1), "S1", None, False, "CASH", Decimal("5"), "COMPLETED")]
    # a RETURNED ticket (odd row) does not count
    tail.append(("R1", D(2024, 2, 1), "S1", None, False, "CASH", Decimal("5"), "RETURNED"))
    tx = tx_rows(spark, base + tail + [("U4", D(2024, 2, 3), "S1", None, False, "CASH", Decimal("5"), "COMPLETED")])
    stores = spark.createDataFrame([("S1", "s", "CR", "c", "EXPRESS", 100, D(2023, 1, 1), "r")], SCHEMAS["stores"])
    alerts = {r.day: r.tickets for r in monitoring.store_activity_monitor(tx, stores).collect()}
    assert D(2024, 1, 31) not in alerts
    assert alerts[D(2024, 2, 1)] == 1
    assert alerts[D(2024, 2, 2)] == 0


def test_feed_parsing_rules(spark):
    # made-up feed rows for the test, including malformed ones
    ts = dt.datetime(2025, 6, 2, 10, tzinfo=dt.timezone.utc)
    rows = [
        ("A", "2025-06-01", "S1", "", "True", "CARD", " 12.50", "COMPLETED", ts, ts, "f1"),
        ("B", "2025-06-31", "S1", None, "False", "CASH", "5.00", "COMPLETED", ts, ts, "f1"),
        ("C", "2025-06-01", "S1", None, "False", "CASH", "N/A", "COMPLETED", ts, ts, "f1"),
        ("D", "2025-06-01", None, None, "False", "CASH", "1.00", "COMPLETED", ts, ts, "f1"),
        ("E", "2025-06-01", "S1", None, "False", "CASH", "", "COMPLETED", ts, ts, "f1"),
        ("A", "2025-06-01", "S1", "X", "True", "CARD", "N/A", "RETURNED", ts + dt.timedelta(hours=1), ts, "f2"),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["ticket_feed"])
    reasons = sorted((r.transaction_id, r.reason) for r in loads.feed_quarantine(feed).collect())
    assert reasons == [("A", "BAD_AMOUNT"), ("B", "BAD_DATE"), ("C", "BAD_AMOUNT"), ("D", "MISSING_STORE"), ("E", "BAD_AMOUNT")]
    staged = loads.stage_feed_tickets(feed).collect()
    assert [(r.transaction_id, r.total_amount, r.customer_id, r.loyalty_card) for r in staged] == [("A", Decimal("12.50"), None, True)]


def test_stratified_assignment_laws(spark):
    stores = spark.createDataFrame(
        [(f"S{i}", "n", "CR", "c", ["A", "B", "C"][i % 3], 100, D(2020, 1, 1), "r") for i in range(17)], SCHEMAS["stores"]
    )
    a = experiments.stratified_assignment(stores, 7)
    b = experiments.stratified_assignment(stores.repartition(5).orderBy(F.rand(3)), 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = a.groupBy("format", "variant").count().collect()
    per = {}
    for r in counts:
        per.setdefault(r.format, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())


def test_scope_rows_grants(spark):
    stores = spark.createDataFrame([("S1", "a", "CR", "c", "EXPRESS", 1, D(2020, 1, 1), "North"),
                                    ("S2", "b", "GT", "c", "EXPRESS", 1, D(2020, 1, 1), "South")], SCHEMAS["stores"])
    grants = spark.createDataFrame([("u1", "analyst", "REGION", "North"), ("u1", "analyst", "STORE", "S1"),
                                    ("u2", "analyst", "ALL", None), ("u3", "data_steward", "COUNTRY", "GT")], SCHEMAS["access_grants"])
    tx = tx_rows(spark, [("T1", D(2024, 1, 1), "S1", "C", True, "CARD", Decimal(1), "COMPLETED"),
                         ("T2", D(2024, 1, 1), "S2", None, False, "CASH", Decimal(1), "COMPLETED"),
                         ("T3", D(2024, 1, 1), "S9", None, False, None, Decimal(1), "COMPLETED")])
    def seen(user):
        return sorted(r.transaction_id for r in governance.scope_rows(tx, stores, grants, user).collect())

    assert seen("u1") == ["T1"] and seen("u2") == ["T1", "T2", "T3"] and seen("u3") == ["T2"] and seen("nobody") == []
    masked = {r.transaction_id: (r.customer_id, r.payment_method) for r in governance.mask_columns(tx, grants, "u1").collect()}
    assert masked["T1"] == ("REDACTED", "REDACTED") and masked["T3"] == (None, None)
    clear = {r.transaction_id: r.customer_id for r in governance.mask_columns(tx, grants, "u3").collect()}
    assert clear["T1"] == "C"


def test_max_gap_earliest_run(spark):
    days = spark.createDataFrame([("S1", D(2024, 1, d)) for d in (1, 5, 6, 10, 20)] + [("S2", D(2024, 1, 1))], "store_id string, d date")
    got = {r.store_id: (r.max_gap_days, r.gap_start, r.gap_end) for r in quality.max_gap(days, ["store_id"], "d").collect()}
    assert got == {"S1": (9, D(2024, 1, 11), D(2024, 1, 19)), "S2": (0, None, None)}
