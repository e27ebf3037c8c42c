"""The KPI framework: eight KPIs with targets and status, baseline targets,
a long scorecard and the bad-data guardrails that protect each KPI.

Every KPI first reduces the facts to its entity-period grain (store-month,
format-week, vendor-quarter, ...); comparisons with an earlier period are
equi joins on a shifted period key, so a missing period is never bridged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import (
    completed,
    days_between,
    iso_week,
    iso_week_monday,
    loyal,
    money,
    month_start,
    pct,
    quarter_start,
    ratio,
    valid,
    value_now,
)
from shelfscope.operators import availability
from shelfscope.operators.cohorts import customer_months
from shelfscope.session import stored_once, stored_table

TICKET_TARGETS = {"HIPERMERCADO": 350.0, "SUPERMERCADO": 250.0, "DESCUENTO": 150.0, "EXPRESS": 120.0}


def _status(x: F.Column, good: F.Column, bad: F.Column, good_label="META", bad_label="ALERTA", mid="VIGILAR") -> F.Column:
    return F.when(x.isNull(), F.lit(None).cast("string")).when(good, F.lit(good_label)).when(bad, F.lit(bad_label)).otherwise(F.lit(mid))


def _shifted(df: DataFrame, keys: list[str], period: str, value: str, shift: F.Column, name: str) -> DataFrame:
    """``df`` with ``name`` = ``value`` of the same keys at the shifted period (equi join)."""
    prev = df.select(*keys, shift.alias(period), F.col(value).alias(name))
    return df.join(prev, [*keys, period], "left")


def store_month_sales(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid GMV and tickets per known store and month, with the store's format and area."""
    return (
        tx.filter(valid())
        .groupBy("store_id", month_start("transaction_date").alias("month"))
        .agg(money(F.sum("total_amount")).alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .join(stores.select("store_id", "format", "size_sqm", "opening_date"), "store_id")
    )


def kpi_gmv_per_sqm(
    tx: DataFrame, stores: DataFrame, target_pct: float = 5.0, store_months: DataFrame | None = None
) -> DataFrame:
    """Valid GMV per m² per store and month, against growth of ``target_pct`` % on the year before.

    ``store_months`` may pass an already computed :func:`store_month_sales`.
    """
    per = (store_month_sales(tx, stores) if store_months is None else store_months).withColumn("gmv_per_sqm", ratio("gmv", "size_sqm"))
    per = _shifted(per, ["store_id"], "month", "gmv_per_sqm", F.add_months("month", 12), "prev_year")
    yoy = pct(F.col("gmv_per_sqm") - F.col("prev_year"), "prev_year")
    return per.select(
        "store_id", "month", "gmv", "size_sqm", "gmv_per_sqm", "prev_year", yoy.alias("yoy_pct"),
        (yoy >= target_pct).alias("on_target"),
    )


def kpi_comp_growth(
    tx: DataFrame, stores: DataFrame, min_age_months: int = 13, store_months: DataFrame | None = None
) -> DataFrame:
    """Monthly same-store growth on the same month a year before, for stores old enough."""
    per = store_month_sales(tx, stores) if store_months is None else store_months
    per = _shifted(per, ["store_id"], "month", "gmv", F.add_months("month", 12), "gmv_prev")
    g = pct(F.col("gmv") - F.col("gmv_prev"), "gmv_prev")
    return per.filter(
        (F.col("opening_date") <= F.add_months("month", -min_age_months))
        & (F.col("gmv") > 0) & (F.col("gmv_prev") > 0)
    ).select(
        "store_id", "month", "gmv", "gmv_prev", g.alias("growth_pct"),
        _status(g, g >= 5, g < 2).alias("status"),
    )


def format_weeks(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid GMV, distinct tickets and average ticket per format and ISO week (keyed by its Monday),
    with the previous week's average ticket."""
    per = (
        tx.filter(valid())
        .select("transaction_id", "store_id", "transaction_date", "total_amount")
        .join(stores.select("store_id", "format"), "store_id")
        .groupBy("format", iso_week_monday("transaction_date").alias("_monday"))
        .agg(money(F.sum("total_amount")).alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .withColumn("avg_ticket", ratio("gmv", "tickets"))
    )
    return _shifted(per, ["format"], "_monday", "avg_ticket", F.date_add("_monday", 7), "prev_avg_ticket")


def kpi_avg_ticket(
    tx: DataFrame, stores: DataFrame, targets=None, fall: float = 0.10, weeks: DataFrame | None = None
) -> DataFrame:
    """Weekly average ticket per format against format targets; alarm on a fall over ``fall``.

    ``weeks`` may pass an already computed :func:`format_weeks`.
    """
    targets = targets or TICKET_TARGETS
    per = format_weeks(tx, stores) if weeks is None else weeks
    target = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v))])[F.col("format")]
    return per.select(
        "format", iso_week("_monday").alias("iso_week"), "gmv", "tickets", "avg_ticket",
        target.alias("target"), (F.col("avg_ticket") > target).alias("on_target"), "prev_avg_ticket",
        F.coalesce(F.col("avg_ticket") < F.lit(1 - fall) * F.col("prev_avg_ticket"), F.lit(False)).alias("alarm"),
    )


def cutoff_date(tx: DataFrame) -> Column:
    """Latest completed ticket date, computed first and used as a literal."""
    return value_now(tx.filter(completed()).agg(F.max("transaction_date")), "date")


def _m1(cells: DataFrame, keys: list[str], cutoff: Column) -> DataFrame:
    """cohort_size, retained and m1 % per cohort; NULL when the next month is not observed yet."""
    per = cells.groupBy(*keys, "cohort_month").agg(
        F.count_if(F.col("offset") == 0).alias("cohort_size"),
        F.count_if(F.col("offset") == 1).alias("retained"),
    )
    return _with_m1_pct(per, cutoff)


def _with_m1_pct(per: DataFrame, cutoff: Column) -> DataFrame:
    observed = F.add_months("cohort_month", 1) <= cutoff
    return per.withColumn("m1_pct", F.when(observed, pct("retained", "cohort_size")))


def kpi_m1_retention(tx: DataFrame, store_cohorts: DataFrame | None = None) -> DataFrame:
    """Share of each monthly loyal cohort buying again the next month (completed tickets, any amount).

    ``store_cohorts`` may pass an already computed :func:`first_store_m1`; every
    loyal customer has exactly one first store, so the chain's counts are the
    sums of the stores' counts.
    """
    if store_cohorts is None:
        per = _m1(customer_months(tx, require_valid=False), [], cutoff_date(tx))
    else:
        per = store_cohorts.groupBy("cohort_month").agg(
            F.sum("cohort_size").alias("cohort_size"), F.sum("retained").alias("retained")
        )
        per = _with_m1_pct(per, cutoff_date(tx))
    m = F.col("m1_pct")
    return per.select(
        "cohort_month", "cohort_size", "retained", "m1_pct", _status(m, m >= 40, m < 30).alias("status")
    )


def first_store_m1(tx: DataFrame) -> DataFrame:
    """Next-month retention per store of first loyal purchase and cohort month."""
    loyal_rows = tx.filter(completed() & loyal())
    first = loyal_rows.groupBy("customer_id").agg(
        F.min_by("store_id", F.struct("transaction_date", "transaction_id")).alias("first_store")
    )
    cm = customer_months(tx, require_valid=False).join(first, "customer_id")
    return _m1(cm, ["first_store"], cutoff_date(tx)).withColumnRenamed("first_store", "store_id")


def kpi_loyalty_penetration(tx: DataFrame, target_pct: float = 45.0, grain: str = "month") -> DataFrame:
    """Share of tickets with a loyalty card per store and ``grain`` (month or week), with the change on the period before."""
    following = {"month": F.add_months("month", 1), "week": F.date_add("week", 7)}[grain]
    per = tx.groupBy("store_id", F.trunc("transaction_date", grain).alias(grain)).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("loyalty_card") == F.lit(True)).alias("card_tickets"),
    ).withColumn("penetration_pct", pct("card_tickets", "tickets"))
    per = _shifted(per, ["store_id"], grain, "penetration_pct", following, "_prev")
    return per.select(
        "store_id", grain, "tickets", "card_tickets", "penetration_pct",
        (F.col("penetration_pct") >= target_pct).alias("on_target"),
        (F.col("penetration_pct") - F.col("_prev")).alias("change_pts"),
    )


def _minmax(x: str, by: list[str]) -> F.Column:
    w = Window.partitionBy(*by)
    lo, hi = F.min(x).over(w), F.max(x).over(w)
    return F.when(hi > lo, F.lit(100.0) * (F.col(x) - lo) / (hi - lo))


def kpi_health_index(
    tx: DataFrame, stores: DataFrame, store_months: DataFrame | None = None, store_cohorts: DataFrame | None = None
) -> DataFrame:
    """Mean of ticket, next-month retention and GMV per m², each scaled 0-100 within format and month.

    ``store_months`` and ``store_cohorts`` may pass already computed
    :func:`store_month_sales` and :func:`first_store_m1`.
    """
    per = (store_month_sales(tx, stores) if store_months is None else store_months).select(
        "store_id", "month", "format",
        ratio("gmv", "tickets").alias("_ticket"), ratio("gmv", "size_sqm").alias("_space"),
    )
    m1 = (first_store_m1(tx) if store_cohorts is None else store_cohorts).select("store_id", F.col("cohort_month").alias("month"), F.col("m1_pct").alias("_ret"))
    per = per.join(m1, ["store_id", "month"], "left")
    by = ["format", "month"]
    scored = per.select(
        "store_id", "month", "format",
        _minmax("_ticket", by).alias("ticket_score"),
        _minmax("_ret", by).alias("retention_score"),
        _minmax("_space", by).alias("space_score"),
    )
    parts = [F.col(c) for c in ("ticket_score", "retention_score", "space_score")]
    n = sum(F.when(p.isNotNull(), 1).otherwise(0) for p in parts)
    total = sum(F.coalesce(p, F.lit(0.0)) for p in parts)
    health = F.when(n > 0, total / n)
    return scored.withColumn("health", health).withColumn(
        "status", _status(F.col("health"), F.col("health") >= 60, F.col("health") < 40, bad_label="URGENTE")
    )


def kpi_vendor_gmroi(
    items: DataFrame, tx: DataFrame, products: DataFrame, vendors: DataFrame, item_days: DataFrame | None = None
) -> DataFrame:
    """Quarterly GMROI per vendor against a 1.5 target, on sales with positive price and cost of known products and vendors.

    ``item_days`` may pass an already computed :func:`availability.item_day_totals`.
    """
    sold = availability.sale_lines(items.filter(F.col("unit_price") > 0), tx) if item_days is None else availability.priced_days(item_days)
    per = (
        sold.join(products.filter(F.col("cost") > 0).select("item_id", "vendor_id", "cost"), "item_id")
        .join(vendors.select("vendor_id"), "vendor_id", "left_semi")
        .groupBy("vendor_id", quarter_start("sale_date").alias("quarter"))
        .agg(money(F.sum("revenue")).alias("gmv"), money(F.sum(F.col("quantity") * F.col("cost"))).alias("cost"))
    )
    g = ratio(F.col("gmv") - F.col("cost"), "cost")
    return per.select(
        "vendor_id", "quarter", "gmv", "cost", g.alias("gmroi"),
        _status(g, g >= 1.5, g < 1, bad_label="RIESGO").alias("status"),
    )


def _month_split(df: DataFrame, keys: list[str], lo: str, hi: str, out: str) -> DataFrame:
    """Days of [lo, hi] falling in each calendar month, one row per key and month."""
    months = F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")))
    rows = df.select(*keys, lo, hi, months.alias("month"))
    days = F.datediff(F.least(F.col(hi), F.last_day("month")), F.greatest(F.col(lo), F.col("month"))) + 1
    return rows.select(*keys, "month", days.cast("bigint").alias(out))


def kpi_stockout_rate(
    items: DataFrame, tx: DataFrame, stores: DataFrame, products: DataFrame, vendors: DataFrame,
    min_history: int = 7, min_gap: int = 3, item_days: DataFrame | None = None,
) -> DataFrame:
    """Monthly stock-out days over expected selling days per vendor.

    Each sale day stands for itself and the days without sales before it, so
    one pass over the sale days gives both counts. ``item_days`` may pass an
    already computed :func:`availability.item_day_totals`.
    """
    prod = products.select("item_id", "vendor_id").join(vendors.select("vendor_id"), "vendor_id", "left_semi")
    spans = (
        availability.qualifying_daily(items, tx, min_history, item_days)
        .join(stores.select("store_id"), "store_id", "left_semi")
        .join(prod, "item_id")
        .select(
            "vendor_id", F.coalesce(F.date_add("_prev", 1), "sale_date").alias("_lo"), F.col("sale_date").alias("_hi"),
            month_start("sale_date").alias("_sold"), (days_between("sale_date", "_prev") - 1 >= min_gap).alias("_gap"),
        )
    )
    empty = F.col("_days") - F.when(F.col("month") == F.col("_sold"), 1).otherwise(0)  # without the sale day itself
    per = _month_split(spans, ["vendor_id", "_sold", "_gap"], "_lo", "_hi", "_days").groupBy("vendor_id", "month").agg(
        F.sum("_days").alias("expected_days"), F.coalesce(F.sum(F.when(F.col("_gap"), empty)), F.lit(0)).cast("bigint").alias("stockout_days")
    )
    rate = pct("stockout_days", "expected_days")
    return per.withColumn("rate_pct", rate).withColumn(
        "status", _status(F.col("rate_pct"), F.col("rate_pct") < 5, F.col("rate_pct") > 15, bad_label="CRITICO")
    )


def kpi_region_rollup(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """GMV per m², average ticket and loyalty penetration per region and month.

    Tickets are reduced to store-month rows in one pass (valid GMV and ticket
    rows for the sales KPIs, all ticket rows and card tickets for
    penetration, which takes every status as the store-level KPI does), then
    summed per region, so each store's area counts once per month and only
    for stores with valid sales that month. GMV per m² divides the GMV of the
    selling stores with a positive area by their area, as the store-level KPI
    leaves stores without an area out. Known stores only; a store listed more
    than once takes its smallest region and area. Ticket counts are rows.
    """
    st = stores.groupBy("store_id").agg(F.min("region").alias("region"), F.min("size_sqm").alias("size_sqm"))
    per_store = tx.groupBy("store_id", month_start("transaction_date").alias("month")).agg(
        money(F.sum(F.when(valid(), F.col("total_amount")))).alias("gmv"),
        F.count_if(valid()).alias("valid_tickets"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("loyalty_card") == F.lit(True)).alias("card_tickets"),
    ).join(st, "store_id")
    selling = F.col("valid_tickets") > 0
    with_area = selling & (F.col("size_sqm") > 0)
    per = per_store.groupBy("region", "month").agg(
        F.count_if(selling).alias("selling_stores"),
        money(F.coalesce(F.sum("gmv"), F.lit(0))).alias("gmv"),
        F.sum(F.when(with_area, F.col("size_sqm"))).cast("bigint").alias("area_sqm"),
        F.sum(F.when(with_area, F.col("gmv"))).alias("_gmv_area"),
        F.sum("valid_tickets").cast("bigint").alias("valid_tickets"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("card_tickets").cast("bigint").alias("card_tickets"),
    )
    return per.select(
        "region", "month", "selling_stores", "gmv", "area_sqm",
        ratio("_gmv_area", "area_sqm").alias("gmv_per_sqm"),
        "valid_tickets", ratio("gmv", "valid_tickets").alias("avg_ticket"),
        "tickets", "card_tickets", pct("card_tickets", "tickets").alias("penetration_pct"),
    )


def kpi_p75_targets(tx: DataFrame, stores: DataFrame, p: float = 0.75) -> DataFrame:
    """Per format, the ``p`` quantile of store GMV per m² in the first full quarter of data."""
    first = tx.filter(valid()).agg(F.min("transaction_date").alias("_min")).select(
        F.when(F.col("_min") == F.trunc("_min", "quarter"), F.col("_min"))
        .otherwise(F.add_months(F.trunc("_min", "quarter"), 3))
    )
    first = value_now(first, "date")
    sold = (
        tx.filter(valid())
        .select("store_id", "transaction_date", "total_amount")
        .filter(F.col("transaction_date").between(first, F.date_sub(F.add_months(first, 3), 1)))
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("_gmv"))
    )
    per = stores.filter(F.col("size_sqm") > 0).join(sold, "store_id", "left").select(
        "format", ratio(F.coalesce(F.col("_gmv"), F.lit(0)), "size_sqm").alias("_v")
    )
    return per.groupBy("format").agg(
        F.count(F.lit(1)).alias("stores"), F.percentile("_v", F.lit(p)).alias("p75_target")
    )


SCORECARD_COLUMNS = ["kpi", "entity_type", "entity_id", "period", "value", "target", "status"]


def kpi_scorecard(
    tx: DataFrame, items: DataFrame, stores: DataFrame, products: DataFrame, vendors: DataFrame
) -> DataFrame:
    """The eight KPIs per entity and month (quarter for GMROI) in one long table.

    The store-month sales, store cohorts and item days that several KPIs share
    are computed once and kept, so lines meet their tickets once.
    """

    def rows(df, kpi, etype, eid, period, value, target, status):
        return df.select(
            F.lit(kpi).alias("kpi"), F.lit(etype).alias("entity_type"), F.col(eid).cast("string").alias("entity_id"),
            F.col(period).alias("period"), F.col(value).cast("double").alias("value"),
            target.cast("double").alias("target"), status.cast("string").alias("status"),
        )

    def on(flag: str) -> F.Column:
        return F.when(F.col(flag), F.lit("META")).when(~F.col(flag), F.lit("ALERTA"))

    sm = stored_once(store_month_sales(tx, stores))
    fs = stored_once(first_store_m1(tx))
    item_days = stored_table(availability.item_day_totals(items, tx))
    gps = kpi_gmv_per_sqm(tx, stores, store_months=sm)
    ticket = (
        tx.filter(valid())
        .join(stores.select("store_id", "format"), "store_id")
        .groupBy("format", month_start("transaction_date").alias("month"))
        .agg(ratio(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_ticket"))
    )
    target = F.create_map(*[x for k, v in TICKET_TARGETS.items() for x in (F.lit(k), F.lit(v))])[F.col("format")]
    ticket = ticket.withColumn("_t", target).withColumn("_ok", F.col("avg_ticket") > F.col("_t"))
    parts = [
        rows(gps, "gmv_per_sqm", "store", "store_id", "month", "gmv_per_sqm", F.col("prev_year") * 1.05, on("on_target")),
        rows(kpi_comp_growth(tx, stores, store_months=sm), "comp_growth", "store", "store_id", "month", "growth_pct", F.lit(5.0), F.col("status")),
        rows(ticket, "avg_ticket", "format", "format", "month", "avg_ticket", F.col("_t"), on("_ok")),
        rows(kpi_m1_retention(tx, fs).withColumn("_chain", F.lit("chain")), "m1_retention", "chain", "_chain", "cohort_month", "m1_pct", F.lit(40.0), F.col("status")),
        rows(kpi_loyalty_penetration(tx), "loyalty_penetration", "store", "store_id", "month", "penetration_pct", F.lit(45.0), on("on_target")),
        rows(kpi_health_index(tx, stores, sm, fs), "health_index", "store", "store_id", "month", "health", F.lit(60.0), F.col("status")),
        rows(kpi_vendor_gmroi(items, tx, products, vendors, item_days), "vendor_gmroi", "vendor", "vendor_id", "quarter", "gmroi", F.lit(1.5), F.col("status")),
        rows(kpi_stockout_rate(items, tx, stores, products, vendors, item_days=item_days), "stockout_rate", "vendor", "vendor_id", "month", "rate_pct", F.lit(5.0), F.col("status")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GUARDRAIL_COLUMNS = ["check_id", "kpi", "check_name", "entity", "period", "value"]


def _breach(df: DataFrame, check_id: int, kpi: str, name: str, entity: F.Column, period: F.Column, value: F.Column) -> DataFrame:
    return df.select(
        F.lit(check_id).alias("check_id"), F.lit(kpi).alias("kpi"), F.lit(name).alias("check_name"),
        entity.cast("string").alias("entity"), period.cast("date").alias("period"), value.cast("double").alias("value"),
    )


def _count_shift(counts: DataFrame, period: str, step: F.Column, share: float) -> DataFrame:
    """Periods whose count moved by more than ``share`` of the previous period's count."""
    c = _shifted(counts, [], period, "n", step, "_prev")
    return c.filter(F.col("_prev").isNotNull() & (F.abs(F.col("n") - F.col("_prev")) > F.lit(share) * F.col("_prev")))


def kpi_guardrails(
    tx: DataFrame, items: DataFrame, stores: DataFrame, products: DataFrame, vendors: DataFrame,
    shift: float = 0.20, mix_points: float = 5.0,
) -> DataFrame:
    """One row per breach of the 23 bad-data checks that guard the eight KPIs.

    Count shifts and the sharp ticket rise use ``shift`` (20 %); an unchanged
    category mix means no category share of line revenue moved more than
    ``mix_points`` points on the previous week. Each KPI that several checks
    read is computed once and kept (:func:`stored_once`). The checks on items
    read the lines summed per store, item and day, so lines meet their tickets once.
    """
    out = []
    month = F.col("month")
    chain = F.lit("chain")
    sm = stored_once(store_month_sales(tx, stores))
    fs = stored_once(first_store_m1(tx))
    item_days = stored_table(availability.item_day_totals(items, tx))
    # GMV per square metre
    gps = kpi_gmv_per_sqm(tx, stores, store_months=sm)
    out.append(_breach(gps.filter(F.col("gmv_per_sqm") < 0), 1, "gmv_per_sqm", "negative", F.col("store_id"), month, F.col("gmv_per_sqm")))
    weekly = (
        tx.filter(valid())
        .groupBy("store_id", iso_week_monday("transaction_date").alias("week"))
        .agg(F.sum("total_amount").alias("_gmv"))
        .join(stores.select("store_id", "size_sqm"), "store_id")
        .withColumn("v", ratio("_gmv", "size_sqm"))
    )
    weekly = _shifted(weekly, ["store_id"], "week", "v", F.date_add("week", 7), "_prev")
    out.append(_breach(weekly.filter(F.col("v") < 0.7 * F.col("_prev")), 2, "gmv_per_sqm", "weekly_fall_over_30pct",
                       F.col("store_id"), F.col("week"), pct(F.col("v") - F.col("_prev"), "_prev")))
    out.append(_breach(stores.filter(F.col("size_sqm").isNull() | (F.col("size_sqm") == 0)), 3, "gmv_per_sqm",
                       "area_zero_or_null", F.col("store_id"), F.lit(None), F.col("size_sqm")))
    # Comparable growth
    comp = stored_once(kpi_comp_growth(tx, stores, store_months=sm))
    last_month = comp.agg(F.max("month")).scalar()
    was = comp.select("store_id", F.add_months("month", 1).alias("month")).filter(F.col("month") <= last_month)
    stopped = was.join(comp.select("store_id", "month"), ["store_id", "month"], "left_anti")
    out.append(_breach(stopped, 4, "comp_growth", "store_stops_being_comparable", F.col("store_id"), month, F.lit(None)))
    out.append(_breach(comp.filter(F.abs(F.col("growth_pct")) > 50), 5, "comp_growth", "growth_beyond_50pct",
                       F.col("store_id"), month, F.col("growth_pct")))
    comp_n = comp.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    out.append(_breach(_count_shift(comp_n, "month", F.add_months("month", 1), shift), 6, "comp_growth",
                       "comparable_count_shift", chain, month, F.col("n")))
    # Average ticket
    fw = stored_once(format_weeks(tx, stores))
    at_week = kpi_avg_ticket(tx, stores, weeks=fw)
    out.append(_breach(at_week.filter(F.col("avg_ticket") < 1), 7, "avg_ticket", "ticket_under_1", F.col("format"), F.lit(None), F.col("avg_ticket")))
    big = (
        tx.filter(valid() & (F.col("total_amount") > 5000))
        .join(stores.filter(F.col("format") == "DESCUENTO").select("store_id"), "store_id", "left_semi")
        .groupBy("store_id", month_start("transaction_date").alias("month"))
        .agg(F.max("total_amount").alias("v"))
    )
    out.append(_breach(big, 8, "avg_ticket", "ticket_over_5000_in_discount_store", F.col("store_id"), month, F.col("v")))
    mix = (
        item_days.join(stores.select("store_id", "format"), "store_id")
        .join(products.select("item_id", "category"), "item_id")
        .groupBy("format", iso_week_monday("sale_date").alias("week"), "category")
        .agg(F.sum("revenue").alias("_rev"))
        .withColumn("share", pct("_rev", F.sum("_rev").over(Window.partitionBy("format", "week"))))
    )
    mix = _shifted(mix, ["format", "category"], "week", "share", F.date_add("week", 7), "_prev_share")
    moved = mix.groupBy("format", "week").agg(F.max(F.abs(F.col("share") - F.coalesce(F.col("_prev_share"), F.lit(0.0)))).alias("_moved"))
    rise = fw.withColumnRenamed("_monday", "week").filter(F.col("avg_ticket") > F.lit(1 + shift) * F.col("prev_avg_ticket")).join(moved, ["format", "week"])
    out.append(_breach(rise.filter(F.col("_moved") <= mix_points), 9, "avg_ticket", "sharp_rise_with_unchanged_mix",
                       F.col("format"), F.col("week"), pct(F.col("avg_ticket") - F.col("prev_avg_ticket"), "prev_avg_ticket")))
    # Retention
    m1 = stored_once(kpi_m1_retention(tx, fs))
    cm = F.col("cohort_month")
    out.append(_breach(m1.filter(F.col("m1_pct") > 100), 10, "m1_retention", "over_100pct", chain, cm, F.col("m1_pct")))
    out.append(_breach(m1.filter(F.col("m1_pct") == 0), 11, "m1_retention", "zero", chain, cm, F.col("m1_pct")))
    span = m1.agg(F.min("cohort_month").alias("_a"), F.max("cohort_month").alias("_b")).select(
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("cohort_month")
    )
    empty = span.join(m1.select("cohort_month"), "cohort_month", "left_anti")
    out.append(_breach(empty, 12, "m1_retention", "empty_cohort", chain, cm, F.lit(0)))
    # Loyalty penetration
    pen = stored_once(kpi_loyalty_penetration(tx))
    p = F.col("penetration_pct")
    out.append(_breach(pen.filter((p < 0) | (p > 100)), 13, "loyalty_penetration", "outside_0_100", F.col("store_id"), month, p))
    weekly = kpi_loyalty_penetration(tx, grain="week").filter(F.col("change_pts") < -5)
    out.append(_breach(weekly, 14, "loyalty_penetration", "fall_over_5_points", F.col("store_id"), F.col("week"), F.col("change_pts")))
    out.append(_breach(pen.filter(p == 100), 15, "loyalty_penetration", "store_at_100pct", F.col("store_id"), month, p))
    # Health index
    hi = stored_once(kpi_health_index(tx, stores, sm, fs))
    h = F.col("health")
    extremes = hi.groupBy("format", "month").agg(
        F.bool_and(h.isin(0.0, 100.0)).alias("_all"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("_all"))
    out.append(_breach(extremes, 16, "health_index", "every_store_at_0_or_100", F.col("format"), month, F.col("n")))
    hi = _shifted(hi, ["store_id"], "month", "health", F.add_months("month", 1), "_prev")
    out.append(_breach(hi.filter(F.abs(h - F.col("_prev")) > 20), 17, "health_index", "monthly_move_over_20_points",
                       F.col("store_id"), month, h - F.col("_prev")))
    # GMROI
    gm = stored_once(kpi_vendor_gmroi(items, tx, products, vendors, item_days))
    q = F.col("quarter")
    out.append(_breach(gm.filter(F.col("gmroi") < 0), 18, "vendor_gmroi", "negative", F.col("vendor_id"), q, F.col("gmroi")))
    out.append(_breach(gm.filter(F.col("gmroi") > 20), 19, "vendor_gmroi", "over_20", F.col("vendor_id"), q, F.col("gmroi")))
    last_q = gm.agg(F.max("quarter")).scalar()
    had = gm.select("vendor_id", F.add_months("quarter", 3).alias("quarter")).filter(q <= last_q)
    gone = had.join(gm.select("vendor_id", "quarter"), ["vendor_id", "quarter"], "left_anti")
    out.append(_breach(gone, 20, "vendor_gmroi", "active_items_fall_to_0", F.col("vendor_id"), q, F.lit(0)))
    # Stock-out rate
    so = stored_once(kpi_stockout_rate(items, tx, stores, products, vendors, item_days=item_days))
    out.append(_breach(so.filter(F.col("rate_pct") >= 100), 21, "stockout_rate", "all_items_out", F.col("vendor_id"), month, F.col("rate_pct")))
    tot = so.groupBy("month").agg(F.sum("stockout_days").alias("_out"), F.sum("expected_days").alias("_exp"))
    out.append(_breach(tot.filter((F.col("_out") == 0) & (F.col("_exp") > 0)), 22, "stockout_rate", "zero_everywhere", chain, month, F.lit(0)))
    pairs = availability.priced_days(item_days).groupBy("store_id", "item_id").agg(
        F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"), F.count(F.lit(1)).alias("_days")
    ).filter(F.col("_days") >= 7)
    monitored = _month_split(pairs, ["store_id", "item_id"], "_lo", "_hi", "_d").groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    out.append(_breach(_count_shift(monitored, "month", F.add_months("month", 1), shift), 23, "stockout_rate",
                       "monitored_item_count_shift", chain, month, F.col("n")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result
