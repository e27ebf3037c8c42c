"""Data-quality audit of the point-of-sale extract.

Checks cover completeness, consistency, uniqueness, validity, referential
integrity, freshness, temporal integrity and experiment integrity. Every check
returns a DataFrame; row-level checks on one table share one aggregation, and
checks over sale days first reduce tickets to store-day rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import (
    completed,
    days_between,
    iso_week,
    iso_week_monday,
    money,
    pct,
    present,
    round_half_up,
)
from shelfscope.operators.groups import first_in_group, group_sizes, repeat_rows
from shelfscope.session import stored_once

# ---------------------------------------------------------------- consistency


def loyalty_consistency(tx: DataFrame) -> DataFrame:
    """Case A: card but no customer id. Case B: customer id but no card."""
    card = F.col("loyalty_card")
    one = tx.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if((card == F.lit(True)) & ~present("customer_id")).alias("_a"),
        F.count_if((card == F.lit(False)) & present("customer_id")).alias("_b"),
    )
    rows = F.inline(
        F.array(
            F.struct(F.lit("A").alias("case_name"), F.col("_a").alias("tickets")),
            F.struct(F.lit("B").alias("case_name"), F.col("_b").alias("tickets")),
        )
    )
    return one.select(rows, "_all").select(
        "case_name", "tickets", round_half_up(pct("tickets", "_all"), 4).alias("pct")
    )


def loyalty_crosstab(tx: DataFrame) -> DataFrame:
    """Tickets by card flag (true, false, NULL) and presence of a customer id."""
    return tx.groupBy("loyalty_card").agg(
        F.count_if(present("customer_id")).alias("with_id"),
        F.count_if(~present("customer_id")).alias("without_id"),
    )


def loyalty_by_payment(tx: DataFrame) -> DataFrame:
    """Tickets by payment method (NULL is its own row) and card flag, zero-filled."""
    card = F.col("loyalty_card")
    return tx.groupBy("payment_method").agg(
        F.count_if(card == F.lit(True)).alias("card_true"),
        F.count_if(card == F.lit(False)).alias("card_false"),
        F.count_if(card.isNull()).alias("card_null"),
    )


def line_subtotals(items: DataFrame) -> DataFrame:
    """Sum of quantity × price and line count per ticket (partial aggregation before the shuffle)."""
    return items.groupBy("transaction_id").agg(
        money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("line_subtotal"),
        F.count(F.lit(1)).alias("_lines"),
    )


def reconcile_totals(tx: DataFrame, items: DataFrame, tol: float = 0.01) -> DataFrame:
    """Per ticket: line subtotal, absolute difference from the header and a mismatch flag.

    The tolerance is compared exactly in decimals, so a difference of exactly
    one cent is not a mismatch. A ticket without lines is flagged apart and is
    never a mismatch.
    """
    lines = line_subtotals(items)
    has = F.col("_lines").isNotNull()
    diff = money(F.abs(F.col("total_amount") - F.col("line_subtotal")))
    return (
        tx.select("transaction_id", "status", "total_amount")
        .join(lines, "transaction_id", "left")
        .select(
            "transaction_id", "status", "total_amount", "line_subtotal",
            diff.alias("abs_diff"),
            has.alias("has_lines"),
            (has & (diff > F.lit(tol).cast("decimal(38,2)"))).alias("mismatch"),
        )
    )


def mismatch_summary(recon: DataFrame) -> DataFrame:
    """Mismatch counts and difference range per status, plus an all-tickets row (status NULL)."""
    m = F.col("mismatch")
    d = F.when(m, F.col("abs_diff"))
    return (
        recon.rollup("status")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(~F.col("has_lines")).alias("no_lines"),
            F.count_if(m).alias("mismatches"),
            F.min(d).alias("min_diff"),
            F.max(d).alias("max_diff"),
            F.avg(d).alias("_mean"),
        )
        .select(
            "status", "tickets", "no_lines", "mismatches",
            round_half_up(pct("mismatches", "tickets"), 2).alias("mismatch_pct"),
            "min_diff", "max_diff",
            round_half_up("_mean", 2).alias("mean_diff"),
        )
    )


# ----------------------------------------------------------------- uniqueness

PAIR = ["transaction_id", "item_id"]
LINE_VALUES = ["quantity", "unit_price", "was_on_promo"]


def _dup_stats(df: DataFrame, keys: list[str], check: str) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(check).alias("check_name"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("keys_repeated"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_involved"),
    ).select(
        "check_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_keys",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("surplus"),
        "keys_repeated", "rows_involved",
    )


def duplicate_keys(tx: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, distinct keys and surplus rows of both primary keys and of the (ticket, item) pair."""
    return (
        _dup_stats(tx, ["transaction_id"], "transactions.transaction_id")
        .unionByName(_dup_stats(items, ["transaction_item_id"], "transaction_items.transaction_item_id"))
        .unionByName(_dup_stats(items, PAIR, "transaction_items.transaction_id+item_id"))
    )


def duplicate_lines(items: DataFrame) -> DataFrame:
    """Every line whose (ticket, item) pair repeats, with the group size and an identical-twin flag.

    Group sizes are map-side-combined counts joined back to the lines, so a
    pair repeated on a large share of all lines is not gathered into one task.
    """
    dups = group_sizes(items, PAIR, "group_rows", min_rows=2)
    return (
        group_sizes(dups, [*PAIR, *LINE_VALUES], "_twin_rows")
        .withColumn("identical_twin", F.col("_twin_rows") > 1)
        .select(
            "transaction_item_id", "transaction_id", "item_id", "quantity", "unit_price", "was_on_promo",
            "group_rows", "identical_twin",
        )
    )


def duplicate_diagnosis(items: DataFrame, pct_threshold: float = 95.0) -> DataFrame:
    """Merge (``AGREGAR``) or keep (``MANTENER``) repeated lines, from the share of identical twins."""
    dups = duplicate_lines(items)
    one = dups.agg(
        F.count(F.lit(1)).alias("rows_involved"),
        F.count_distinct(*[F.col(k) for k in PAIR]).alias("_pairs"),
        F.count_if("identical_twin").alias("identical_rows"),
    )
    ip = round_half_up(pct("identical_rows", "rows_involved"), 1)
    return one.select(
        (F.col("rows_involved") - F.col("_pairs")).alias("surplus_rows"),
        "rows_involved", "identical_rows", ip.alias("identical_pct"),
        F.when(F.col("rows_involved") == 0, F.lit("OK"))
        .when(ip >= F.lit(pct_threshold), F.lit("AGREGAR"))
        .otherwise(F.lit("MANTENER"))
        .alias("decision"),
    )


def collapse_duplicate_lines(items: DataFrame) -> DataFrame:
    """Merge lines of one ticket and item that agree in price and promo flag, summing quantity."""
    return items.groupBy("transaction_id", "item_id", "unit_price", "was_on_promo").agg(
        F.min("transaction_item_id").alias("transaction_item_id"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines_merged"),
    ).select("transaction_item_id", "transaction_id", "item_id", "unit_price", "was_on_promo", "quantity", "lines_merged")


# ------------------------------------------------------------------- validity


def amount_validity(tx: DataFrame) -> DataFrame:
    """Zero and negative ticket totals per status and overall (status NULL)."""
    a = F.col("total_amount")
    return (
        tx.rollup("status")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(a == 0).alias("zero"),
            F.count_if(a < 0).alias("negative"),
        )
        .select(
            "status", "tickets", "zero", "negative",
            round_half_up(pct("zero", "tickets"), 4).alias("zero_pct"),
            round_half_up(pct("negative", "tickets"), 4).alias("negative_pct"),
        )
    )


def line_validity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of invalid prices and quantities on lines and of non-positive product costs."""
    p, q, promo = F.col("unit_price"), F.col("quantity"), F.col("was_on_promo")
    li = items.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((p == 0) & (promo == F.lit(False))).alias("zero_price_no_promo"),
        F.count_if((p == 0) & (promo == F.lit(True))).alias("zero_price_promo"),
        F.count_if(p < 0).alias("negative_price"),
        F.count_if(q <= 0).alias("quantity_not_positive"),
    )
    checks = ["zero_price_no_promo", "zero_price_promo", "negative_price", "quantity_not_positive"]
    lines = li.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n")) for c in checks])), "_rows"
    )
    costs = products.agg(
        F.lit("cost_not_positive").alias("check_name"),
        F.count_if(F.col("cost") <= 0).alias("n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return lines.unionByName(costs).select("check_name", "n", round_half_up(pct("n", "_rows"), 4).alias("pct"))


# ------------------------------------------------------- referential integrity


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, link: str) -> DataFrame:
    """Distinct non-null child values with no parent row, and the child rows holding them."""
    counts = child.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("orphan_value")).agg(
        F.count(F.lit(1)).alias("rows_affected")
    )
    keys = parent.select(F.col(parent_key).alias("orphan_value"))
    return counts.join(keys, "orphan_value", "left_anti").select(
        F.lit(link).alias("link"), "orphan_value", "rows_affected"
    )


def orphan_keys(
    tx: DataFrame, items: DataFrame, products: DataFrame, vendors: DataFrame, stores: DataFrame, promos: DataFrame
) -> DataFrame:
    """Orphan values of every foreign-key link of the extract."""
    return (
        orphans(tx, "store_id", stores, "store_id", "transactions.store_id->stores")
        .unionByName(orphans(products, "vendor_id", vendors, "vendor_id", "products.vendor_id->vendor_master"))
        .unionByName(orphans(items, "item_id", products, "item_id", "transaction_items.item_id->products"))
        .unionByName(orphans(promos, "store_id", stores, "store_id", "store_promotions.store_id->stores"))
        .unionByName(
            orphans(items, "transaction_id", tx, "transaction_id", "transaction_items.transaction_id->transactions")
        )
    )


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue items that appear on no ticket line."""
    return products.join(items.select("item_id").distinct(), "item_id", "left_anti").select(
        "item_id", "item_name", "category", "vendor_id"
    )


# ------------------------------------------------------------------ freshness


def store_days(tx: DataFrame) -> DataFrame:
    """Completed tickets per store and day."""
    return (
        tx.filter(completed())
        .groupBy("store_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def daily_store_activity(tx: DataFrame) -> DataFrame:
    """Completed tickets per store-day with the data set's first and last day, span and active stores.

    The store-day counts feed both the rows and the one-row span, so they are
    computed once and kept.
    """
    days = stored_once(store_days(tx))
    span = days.agg(
        F.struct(
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
            F.count_distinct("store_id").alias("active_stores"),
        )
    ).scalar()
    return days.select(
        "store_id", "transaction_date", "tickets",
        span["first_day"].alias("first_day"), span["last_day"].alias("last_day"),
        (days_between(span["last_day"], span["first_day"]) + 1).alias("span_days"),
        span["active_stores"].alias("active_stores"),
    )


def activity_coverage(tx: DataFrame, min_pct: float = 95.0) -> DataFrame:
    """Per store: first and last completed sale, active, expected and missing days, coverage."""
    per = store_days(tx).groupBy("store_id").agg(
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.count(F.lit(1)).alias("active_days"),
    )
    expected = days_between("last_sale", "first_sale") + 1
    cov = pct("active_days", expected)
    return per.select(
        "store_id", "first_sale", "last_sale", "active_days",
        expected.alias("expected_days"),
        (expected - F.col("active_days")).cast("bigint").alias("missing_days"),
        round_half_up(cov, 2).alias("coverage_pct"),
        (cov < F.lit(min_pct)).alias("low_coverage"),
    )


def max_gap(days: DataFrame, keys: list[str], date: str) -> DataFrame:
    """Longest run of empty days between two active days per key, with the earliest such run.

    ``days`` holds one row per key and active date. 0 and NULL bounds when a key
    has fewer than two active dates.
    """
    w = Window.partitionBy(*keys).orderBy("_d")
    gaps = days.select(*keys, F.col(date).alias("_d")).withColumn("_prev", F.lag("_d").over(w)).withColumn(
        "_gap", days_between("_d", "_prev") - 1
    )
    best = F.min_by(F.col("_prev"), F.when(F.col("_gap").isNotNull(), F.struct((-F.col("_gap")).alias("g"), F.col("_prev").alias("p"))))
    per = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        best.alias("_best_prev"),
    )
    has = F.col("max_gap_days") > 0
    return per.select(
        *keys, "active_days", "max_gap_days",
        F.when(has, F.date_add("_best_prev", 1)).alias("gap_start"),
        F.when(has, F.date_add("_best_prev", F.col("max_gap_days"))).alias("gap_end"),
    )


def store_max_gap(tx: DataFrame) -> DataFrame:
    """Longest gap in completed sales per store."""
    return max_gap(store_days(tx), ["store_id"], "transaction_date")


def gap_alerts(tx: DataFrame, stores: DataFrame, red: int = 7, yellow: int = 3) -> DataFrame:
    """Stores classed ``ROJO``, ``AMARILLO``, ``NORMAL`` or ``SIN_VENTAS`` by their longest sales gap."""
    gaps = store_max_gap(tx).select("store_id", "max_gap_days")
    g = F.col("max_gap_days")
    return (
        stores.select("store_id", "store_name", "country", "format")
        .join(gaps, "store_id", "full_outer")
        .select(
            "store_id", "store_name", "country", "format", "max_gap_days",
            F.when(g.isNull(), F.lit("SIN_VENTAS"))
            .when(g >= red, F.lit("ROJO"))
            .when(g >= yellow, F.lit("AMARILLO"))
            .otherwise(F.lit("NORMAL"))
            .alias("level"),
        )
    )


def weekly_store_activity(tx: DataFrame, top: int = 20) -> DataFrame:
    """Completed tickets per ISO week for the ``top`` stores with most active days, zero-filled.

    The grid is built per kept store by expanding its week range, then limited
    to weeks that hold any completed sale; no store-by-week cross product.
    The store-day counts, read four times, are computed once and kept.
    """
    days = stored_once(store_days(tx))
    kept = (
        days.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("_active"))
        .withColumn("_rk", F.row_number().over(Window.orderBy(F.col("_active").desc(), F.col("store_id"))))
        .filter(F.col("_rk") <= top)
        .select("store_id")
    )
    weeks = days.select(iso_week("transaction_date").alias("iso_week")).distinct()
    bounds = days.agg(
        F.struct(
            iso_week_monday(F.min("transaction_date")).alias("lo"), iso_week_monday(F.max("transaction_date")).alias("hi")
        )
    ).scalar()
    grid = (
        kept.select("store_id", F.explode(F.sequence(bounds["lo"], bounds["hi"], F.expr("INTERVAL 7 DAYS"))).alias("_monday"))
        .select("store_id", iso_week("_monday").alias("iso_week"))
        .join(weeks, "iso_week")
    )
    counts = (
        days.join(kept, "store_id", "left_semi")
        .groupBy("store_id", iso_week("transaction_date").alias("iso_week"))
        .agg(F.sum("tickets").alias("_n"))
    )
    return grid.join(counts, ["store_id", "iso_week"], "left").select(
        "store_id", "iso_week", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("tickets")
    )


# ---------------------------------------------------------- temporal integrity


def pre_opening_sales(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Tickets dated before their store opened, summarised per store."""
    return (
        tx.select("store_id", "transaction_date")
        .join(stores.select("store_id", "store_name", "opening_date"), "store_id")
        .filter(F.col("transaction_date") < F.col("opening_date"))
        .groupBy("store_id", "store_name", "opening_date")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .withColumn("days_early", days_between("opening_date", "first_date"))
    )


def new_stores(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores that opened after the first completed sale in the data."""
    first = tx.filter(completed()).agg(F.min("transaction_date")).scalar()
    return stores.filter(F.col("opening_date") > first).select(
        "store_id", "store_name", "format", "country", "opening_date",
        days_between("opening_date", first).alias("days_after"),
    )


# -------------------------------------------------------- experiment integrity


def experiment_design(promos: DataFrame) -> DataFrame:
    """Stores, first start, last end and inclusive duration per experiment, type and arm."""
    return (
        promos.groupBy("promo_name", "promo_type", "variant")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
        .withColumn("duration_days", days_between("end_date", "start_date") + 1)
    )


def doubly_assigned(promos: DataFrame) -> DataFrame:
    """(store_id, promo_name) with two or more distinct arms, and how many."""
    return (
        promos.groupBy("store_id", "promo_name")
        .agg(F.count_distinct("variant").alias("n_variants"))
        .filter(F.col("n_variants") > 1)
    )


def double_assignment(promos: DataFrame) -> DataFrame:
    """Every assignment row of a store placed in more than one arm of the same experiment."""
    return promos.join(doubly_assigned(promos), ["store_id", "promo_name"]).select(
        "store_id", "promo_name", "variant", "start_date", "end_date", "promo_type", "n_variants"
    )


def assignment_overlaps(promos: DataFrame) -> DataFrame:
    """Pairs of one store's assignment rows whose closed date intervals intersect.

    Rows are ordered by (start, end, experiment, variant, type); each pair is
    reported once with the earlier row first, and identical rows are distinct
    rows. The pairs come from an interval join instead of pairing all rows of
    a store: identical rows are first collapsed with their copy count, each row
    is spread over the calendar months between its lower and upper date, and
    rows meet only on (store, month). A pair is kept in one month only, the
    month of the later of the two lower dates, which both rows cover whenever
    they intersect. Copies are expanded at the end (n_a x n_b for two distinct
    rows, n(n-1)/2 among copies of one row) by the skew-safe row repeater.
    """
    cols = ["store_id", "promo_name", "variant", "start_date", "end_date", "promo_type"]
    order = ["start_date", "end_date", "promo_name", "variant", "promo_type"]
    lo, hi = F.least("start_date", "end_date"), F.greatest("start_date", "end_date")
    months = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    spread = promos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).select(
        *cols, "_n", F.struct(*order).alias("_key"), lo.alias("_lo"), F.explode(months).alias("_month")
    )
    a = spread.select(*[F.col(c).alias(f"a_{c}") for c in spread.columns])
    b = spread.select(*[F.col(c).alias(f"b_{c}") for c in spread.columns])
    cond = (
        (F.col("a_store_id") == F.col("b_store_id"))
        & (F.col("a__month") == F.col("b__month"))
        & (F.col("a__key") <= F.col("b__key"))
        & (F.col("a_start_date") <= F.col("b_end_date"))
        & (F.col("b_start_date") <= F.col("a_end_date"))
        & (F.col("a__month") == F.trunc(F.greatest("a__lo", "b__lo"), "month"))
    )
    same_row = F.col("a__key") == F.col("b__key")
    copies = F.when(same_row, F.col("a__n") * (F.col("a__n") - 1) / 2).otherwise(F.col("a__n") * F.col("b__n"))
    pairs = a.join(b, cond).select(
        F.col("a_store_id").alias("store_id"),
        F.col("a_promo_name").alias("promo_a"), F.col("a_variant").alias("variant_a"),
        F.col("a_start_date").alias("start_a"), F.col("a_end_date").alias("end_a"),
        F.col("b_promo_name").alias("promo_b"), F.col("b_variant").alias("variant_b"),
        F.col("b_start_date").alias("start_b"), F.col("b_end_date").alias("end_b"),
        (F.col("a_promo_name") == F.col("b_promo_name")).alias("same_experiment"),
        copies.cast("long").alias("_copies"),
    )
    return repeat_rows(pairs, "_copies")


def pretest_totals(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Per arm: stores, and mean store GMV and tickets over completed sales before the start.

    Tickets are reduced to store-day sums before they meet the assignments; a
    store without pre-start sales counts as 0; a doubly assigned store counts in both arms.
    """
    starts = promos.groupBy("promo_name").agg(F.min("start_date").alias("_start"))
    arms = promos.select("promo_name", "variant", "store_id").distinct()
    stores_in = promos.select("promo_name", "store_id").distinct().join(starts, "promo_name")
    daily = (
        tx.filter(completed())
        .groupBy("store_id", "transaction_date")
        .agg(F.sum("total_amount").alias("_gmv"), F.count(F.lit(1)).alias("_n"))
    )
    pre = (
        stores_in.join(daily, "store_id")
        .filter(F.col("transaction_date") < F.col("_start"))
        .groupBy("promo_name", "store_id")
        .agg(F.sum("_gmv").alias("gmv"), F.sum("_n").alias("tickets"))
    )
    return (
        arms.join(pre, ["promo_name", "store_id"], "left")
        .groupBy("promo_name", "variant")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.avg(F.coalesce(F.col("gmv"), F.lit(0)).cast("double")).alias("mean_gmv"),
            F.avg(F.coalesce(F.col("tickets"), F.lit(0)).cast("double")).alias("mean_tickets"),
        )
    )


# ------------------------------------------------------------- row-level flags


def _reasons(*pairs: tuple[F.Column, str]) -> F.Column:
    return F.concat_ws(",", *[F.when(cond, F.lit(tag)) for cond, tag in pairs])


def ticket_quality_flags(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Every ticket with the quality rules it breaks, in a fixed order, and an exclude flag."""
    st = stores.select("store_id", F.col("opening_date").alias("_open"), F.lit(True).alias("_known"))
    card = F.col("loyalty_card")
    heads = tx.select("transaction_id", "transaction_date", "store_id", "total_amount", "status", "loyalty_card", "customer_id")
    firsts = first_in_group(heads, ["transaction_id"], ["transaction_date", "store_id", "total_amount", "status"], "_first")
    flagged = firsts.join(st, "store_id", "left")
    reasons = _reasons(
        (~F.col("_first"), "DUP_KEY"),
        (completed() & (F.col("total_amount") <= 0), "BAD_AMOUNT"),
        (F.col("_known").isNull(), "ORPHAN_STORE"),
        (F.col("transaction_date") < F.col("_open"), "PRE_OPENING"),
        (((card == F.lit(True)) & ~present("customer_id")) | ((card == F.lit(False)) & present("customer_id")), "LOYALTY_CONFLICT"),
    )
    return flagged.select("transaction_id", reasons.alias("reasons")).withColumn("exclude", F.col("reasons") != "")


def line_quality_flags(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with the quality rules it breaks, in a fixed order, and an exclude flag."""
    prod = products.select("item_id", F.col("cost").alias("_cost"), F.lit(True).alias("_known"))
    p = F.col("unit_price")
    lines = items.select("transaction_item_id", *PAIR, "quantity", "unit_price", "was_on_promo")
    flagged = first_in_group(lines, PAIR, ["transaction_item_id"], "_first").join(prod, "item_id", "left")
    reasons = _reasons(
        (~F.col("_first"), "DUP_PAIR"),
        ((p == 0) & ~F.coalesce(F.col("was_on_promo"), F.lit(False)), "ZERO_PRICE"),
        (p < 0, "NEG_PRICE"),
        (F.col("quantity") <= 0, "BAD_QTY"),
        (F.col("_known").isNull(), "ORPHAN_ITEM"),
        (F.col("_cost") <= 0, "BAD_COST"),
    )
    return flagged.select("transaction_item_id", reasons.alias("reasons")).withColumn(
        "exclude", F.col("reasons") != ""
    )


def _finding(seq: int, dimension: str, check: str, value: F.Column, action: str) -> list[F.Column]:
    return [
        F.lit(seq).alias("seq"), F.lit(dimension).alias("dimension"), F.lit(check).alias("check_name"),
        value.cast("double").alias("value"), F.lit(action).alias("action"),
    ]


def quality_audit_findings(
    tx: DataFrame, items: DataFrame, stores: DataFrame, products: DataFrame, vendors: DataFrame, promos: DataFrame
) -> DataFrame:
    """The whole audit as 14 findings: dimension, check, measured value and recommended action.

    Ticket-level checks share one pass over the tickets (the store table is
    broadcast); line-level checks share one pass over the lines.
    """
    tx = tx.withColumn("customer_id", F.when(present("customer_id"), F.col("customer_id")))
    card = F.col("loyalty_card")
    st = stores.select("store_id", F.col("opening_date").alias("_open"))
    heads = tx.agg(
        *_finding(1, "completitud", "customer_id_null_pct",
                  round_half_up(pct(F.count_if(F.col("customer_id").isNull()), F.count(F.lit(1))), 2),
                  "tratar tickets sin cliente como anonimos"),
    ).unionByName(
        tx.agg(*_finding(2, "consistencia", "loyalty_card_vs_customer_id",
                         F.count_if((card == F.lit(True)) & F.col("customer_id").isNull())
                         + F.count_if((card == F.lit(False)) & F.col("customer_id").isNotNull()),
                         "excluir de analisis de lealtad"))
    )
    recon = reconcile_totals(tx, items)
    mism = recon.agg(*_finding(3, "consistencia", "header_vs_lines_mismatch", F.count_if("mismatch"),
                               "usar el encabezado como fuente de GMV"))
    dups = duplicate_keys(tx, items).select(
        F.when(F.col("check_name") == "transactions.transaction_id", 4)
        .when(F.col("check_name") == "transaction_items.transaction_item_id", 5)
        .otherwise(6).alias("seq"),
        F.lit("unicidad").alias("dimension"),
        F.concat(F.col("check_name"), F.lit(" surplus")).alias("check_name"),
        F.col("surplus").cast("double").alias("value"),
        F.when(F.col("check_name").endswith("item_id") & F.col("check_name").contains("+"),
               F.lit("revisar lineas repetidas antes de agregar"))
        .otherwise(F.lit("deduplicar por clave")).alias("action"),
    )
    amounts = tx.agg(*_finding(7, "validez", "total_amount_not_positive", F.count_if(F.col("total_amount") <= 0),
                               "excluir montos no positivos del GMV"))
    prices = items.agg(*_finding(8, "validez", "zero_price_no_promo",
                                 F.count_if((F.col("unit_price") == 0) & (F.col("was_on_promo") == F.lit(False))),
                                 "excluir lineas con precio cero sin promocion"))
    o_store = orphans(tx, "store_id", stores, "store_id", "").agg(
        *_finding(9, "integridad referencial", "orphan_store_id", F.count(F.lit(1)), "mantener y marcar tienda desconocida"))
    o_vendor = orphans(products, "vendor_id", vendors, "vendor_id", "").agg(
        *_finding(10, "integridad referencial", "orphan_vendor_id", F.count(F.lit(1)), "asignar proveedor desconocido"))
    o_item = orphans(items, "item_id", products, "item_id", "").agg(
        *_finding(11, "integridad referencial", "orphan_item_id", F.count(F.lit(1)), "excluir de analisis por producto"))
    gaps = store_max_gap(tx).agg(
        *_finding(12, "frescura", "stores_gap_7_days_or_more", F.count_if(F.col("max_gap_days") >= 7),
                  "revisar cierres de tienda"))
    early = tx.join(st, "store_id").agg(
        *_finding(13, "integridad temporal", "tickets_before_opening",
                  F.count_if(F.col("transaction_date") < F.col("_open")), "revisar fecha de apertura"))
    double = doubly_assigned(promos).agg(
        *_finding(14, "integridad experimental", "stores_in_both_arms", F.count_distinct("store_id"),
                  "excluir tiendas de ambos brazos del experimento"))
    out = heads
    for part in (mism, dups, amounts, prices, o_store, o_vendor, o_item, gaps, early, double):
        out = out.unionByName(part)
    return out
