"""Weekly figures for a dashboard with a format and a country filter, and store KPIs by week, month and quarter.

Each filter can also be set to all, so every figure is needed per format and
country, per format, per country and for the chain. Sums are added up from
store-weeks. Distinct customers can't be added: a customer who shops in two
countries counts once in a total. So every loyal customer gets a number once,
and each week, format and country keeps its customers as bitmaps over those
numbers, which are united for the totals. This is exact, and the cost of a
total does not depend on the number of tickets behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import iso_week_monday, loyal, money, month_start, pct, quarter_start, ratio, valid
from shelfscope.operators.sales import cutoff
from shelfscope.session import stored_once

ALL = "ALL"
FILTERS = ["format", "country"]


def _totals(rows: DataFrame, *figures) -> DataFrame:
    """``figures`` per week for every choice of the filters; ``level`` tells totals from a format or country of that name."""
    # The key columns are copied so that the figures still see the original ones.
    cube = rows.withColumns({f"_{c}": F.col(c) for c in FILTERS}).groupingSets(
        [[F.col("week_start"), *[F.col(f"_{c}") for c in kept]] for kept in (FILTERS, ["format"], ["country"], [])],
        "week_start", *[F.col(f"_{c}") for c in FILTERS],
    )
    found = cube.agg(F.grouping_id().alias("level"), *figures)
    for bit, c in enumerate(reversed(FILTERS)):
        found = found.withColumn(f"_{c}", F.when(F.getbit("level", F.lit(bit)) == 1, F.lit(ALL)).otherwise(F.col(f"_{c}")))
    return found.withColumnsRenamed({f"_{c}": c for c in FILTERS})


def loyal_customers(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct loyal customers with a valid ticket, per week and choice of the filters."""
    visits = tx.filter(valid() & loyal()).select(iso_week_monday("transaction_date").alias("week_start"), "store_id", "customer_id").distinct()
    visits = visits.join(stores.select("store_id", *FILTERS), "store_id").select("week_start", *FILTERS, "customer_id").distinct()
    # Stored, as the numbers depend on how rows are dealt to tasks; they are dense within each task's rows.
    numbers = stored_once(visits.select("customer_id").distinct().withColumn("number", F.monotonically_increasing_id()))
    seen = visits.join(numbers, "customer_id").withColumn("part", F.bitmap_bucket_number("number"))
    maps = seen.groupBy("week_start", *FILTERS, "part").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))
    # A total unites the bitmaps of one part of the numbers at a time, and then adds up the parts.
    united = maps.withColumn("week_start", F.struct("week_start", "part"))
    united = _totals(united, F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return united.groupBy(F.col("week_start.week_start").alias("week_start"), *FILTERS, "level").agg(F.sum("n").alias("loyal_customers"))


def dashboard_weekly_cube(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Headline figures and their change on the week before, per week, format and country, with ``ALL`` for totals.

    Weeks start on Monday. Tickets of unknown stores don't count, and a choice
    without valid tickets in a week has no row.
    """
    card = F.coalesce("loyalty_card", F.lit(False))
    weeks = tx.groupBy(iso_week_monday("transaction_date").alias("week_start"), "store_id").agg(
        F.count("*").alias("all_tickets"),
        F.count_if(card).alias("card_tickets"),
        F.count_if(valid()).alias("tickets"),
        money(F.sum(F.when(valid(), F.col("total_amount")))).alias("gmv"),
    )
    weeks = weeks.join(stores.select("store_id", "size_sqm", *FILTERS), "store_id")
    sized = (F.col("tickets") > 0) & (F.col("size_sqm") > 0)
    cube = _totals(
        weeks,
        money(F.sum("gmv")).alias("gmv"),
        F.sum("tickets").alias("tickets"),
        pct(F.sum("card_tickets"), F.sum("all_tickets")).alias("loyalty_pct"),
        ratio(F.sum(F.when(sized, F.col("gmv"))), F.sum(F.when(sized, F.col("size_sqm")))).alias("gmv_per_sqm"),
    ).filter("tickets > 0").withColumn("avg_ticket", ratio("gmv", "tickets"))

    people = loyal_customers(tx, stores).select(*[F.col(c).alias(f"_{c}") for c in ("week_start", *FILTERS, "level")], "loyal_customers")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("week_start", *FILTERS, "level")]
    cube = cube.join(people, same, "left")

    # One row per week in each window.
    choice = Window.partitionBy(*FILTERS, "level").orderBy("week_start")
    follows = F.lag("week_start").over(choice) == F.date_sub("week_start", 7)
    before = lambda c: F.when(follows, F.lag(c).over(choice))
    changes = [pct(F.col(c) - before(c), before(c)).alias(f"{c}_change_pct") for c in ("gmv", "avg_ticket", "gmv_per_sqm")]
    return cube.select(
        "week_start", *FILTERS, "gmv", "avg_ticket", "gmv_per_sqm", "loyalty_pct",
        F.coalesce("loyal_customers", F.lit(0)).cast("long").alias("loyal_customers"),
        *changes, (F.col("loyalty_pct") - before("loyalty_pct")).alias("loyalty_change"),
    )


def kpi_period_report(tx: DataFrame, stores: DataFrame, new_months: int = 13, alarm_points: float = 5.0) -> DataFrame:
    """Space productivity, comparable growth and loyalty penetration per store by week, month and quarter.

    A store's growth against the same month or quarter a year earlier needs
    sales in both, a period that has ended, and an opening at least
    ``new_months`` before it. Weeks in which penetration falls by more than
    ``alarm_points`` since the week before raise an alarm.
    """
    card = F.coalesce("loyalty_card", F.lit(False))
    daily = tx.groupBy("store_id", F.col("transaction_date").alias("day")).agg(
        money(F.coalesce(F.sum(F.when(valid(), F.col("total_amount"))), F.lit(0))).alias("gmv"), F.count("*").alias("tickets"), F.count_if(card).alias("cards"),
    )
    starts = {"WEEK": iso_week_monday("day"), "MONTH": month_start("day"), "QUARTER": quarter_start("day")}
    period = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()]))
    sums = daily.select("store_id", "gmv", "tickets", "cards", period.alias("p")).groupBy("p.grain", "p.period_start", "store_id")
    sums = stored_once(sums.agg(money(F.sum("gmv")).alias("gmv"), F.sum("tickets").alias("tickets"), F.sum("cards").alias("cards")))
    known = stores.select(F.col("store_id").alias("_store"), "size_sqm", "opening_date")
    rows = sums.join(known, F.col("store_id") == F.col("_store")).withColumn("penetration_pct", pct("cards", "tickets"))

    start, grain = F.col("period_start"), F.col("grain")
    ago = sums.filter("grain <> 'WEEK'").select(F.col("grain").alias("_grain"), F.add_months("period_start", 12).alias("_start"), F.col("store_id").alias("_id"), F.col("gmv").alias("_gmv"))
    rows = rows.join(ago, (grain == F.col("_grain")) & (start == F.col("_start")) & (F.col("store_id") == F.col("_id")), "left")
    ends = F.date_sub(F.add_months(start, F.when(grain == "MONTH", 1).otherwise(3)), 1)
    comparable = (F.col("gmv") > 0) & (F.col("_gmv") > 0) & (ends <= cutoff(tx)) & (F.col("opening_date") <= F.add_months(start, -new_months))

    order = Window.partitionBy("grain", "store_id").orderBy("period_start")
    before = F.when(grain == "WEEK", F.date_sub(start, 7)).otherwise(F.add_months(start, F.when(grain == "MONTH", -1).otherwise(-3)))
    change = F.when(F.lag("period_start").over(order) == before, F.col("penetration_pct") - F.lag("penetration_pct").over(order))
    return rows.withColumn("penetration_change", change).select(
        "grain", "period_start", "store_id", "gmv", F.when(F.col("size_sqm") > 0, ratio("gmv", "size_sqm")).alias("gmv_per_sqm"),
        F.when(comparable, pct(F.col("gmv") - F.col("_gmv"), "_gmv")).alias("comp_growth_pct"), "tickets", "penetration_pct", "penetration_change",
        F.coalesce((grain == "WEEK") & (F.col("penetration_change") < -alarm_points), F.lit(False)).alias("penetration_alarm"),
    )
