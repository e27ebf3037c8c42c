"""Jobs: one function per report, taking a session and the folder of tables.

Each job reads the tables it needs with their declared schemas and composes
operators; nothing is collected to the driver. Jobs that write (marts, loads,
streams) put their files in a new folder under the session's shared checkpoint
folder and return the written result read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import (
    availability,
    cohorts,
    dashboard,
    experiments,
    governance,
    kpis,
    loads,
    merchandise,
    monitoring,
    nightly,
    profile,
    quality,
    sales,
    store_studies,
    warehouse,
)
from shelfscope.session import run_dir
from shelfscope.sources import Tables
from shelfscope.streaming import hourly as ticket_loads
from shelfscope.streaming import tickets as ticket_streams

# The feed as a pattern, which a stream can read whether it is one file or a folder of part files.
FEED = "ticket_feed.parque[t]"


def reporting_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting calendar derived from the data's cutoff."""
    return sales.reporting_periods(Tables(spark, base_dir).transactions)


def comp_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date same-store growth per comparable store."""
    t = Tables(spark, base_dir)
    return sales.comp_sales(t.transactions, t.stores)


def comp_sales_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparable-store totals by country and format, format, and chain."""
    t = Tables(spark, base_dir)
    return sales.comp_sales_benchmark(t.transactions, t.stores)


def space_productivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV and tickets per m² in the previous quarter, with low-performer flag."""
    t = Tables(spark, base_dir)
    return sales.space_productivity(t.transactions, t.stores)


def valid_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid tickets with store attributes."""
    t = Tables(spark, base_dir)
    return sales.valid_sales(t.transactions, t.stores)


def enriched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of valid tickets with revenue and dimension attributes."""
    t = Tables(spark, base_dir)
    return sales.enriched_lines(t.transaction_items, t.transactions, t.products, t.vendors, t.stores)


def weekly_gmv_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV per ISO week and store format."""
    t = Tables(spark, base_dir)
    return sales.weekly_gmv_by_format(t.transactions, t.stores)


def weekly_gmv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks and mean, max and min chain-wide weekly GMV."""
    t = Tables(spark, base_dir)
    return sales.weekly_gmv_summary(t.transactions, t.stores)


def seasonality_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient of variation of weekly GMV per format."""
    t = Tables(spark, base_dir)
    return sales.seasonality_cv(t.transactions, t.stores)


def peak_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three highest and three lowest weeks of chain GMV."""
    t = Tables(spark, base_dir)
    return sales.peak_weeks(t.transactions, t.stores)


def country_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV share per country and the top-two share."""
    t = Tables(spark, base_dir)
    return sales.country_concentration(t.transactions, t.stores)


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ticket and share of tickets per payment method."""
    return sales.payment_mix(Tables(spark, base_dir).transactions)


# ------------------------------------------------------------------ profiling


def profile_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of the tickets table."""
    return profile.profile_schema(Tables(spark, base_dir).transactions)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of ticket amounts, line quantities and line prices."""
    t = Tables(spark, base_dir)
    return profile.profile_numeric(
        {
            "transactions": (t.transactions, ["total_amount"]),
            "transaction_items": (t.transaction_items, ["quantity", "unit_price"]),
        }
    )


def profile_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values and most frequent value of the main text columns."""
    t = Tables(spark, base_dir)
    return profile.profile_categorical(
        {
            "transactions": (t.transactions, ["store_id", "payment_method", "status"]),
            "stores": (t.stores, ["country", "format", "region"]),
            "products": (t.products, ["category", "brand", "vendor_id"]),
        }
    )


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of payment method, status, store format and country, and vendor tier."""
    t = Tables(spark, base_dir)
    return profile.value_counts(
        {
            "transactions": (t.transactions, ["payment_method", "status"]),
            "stores": (t.stores, ["format", "country"]),
            "vendor_master": (t.vendors, ["tier"]),
        }
    )


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL or blank) per column of tickets and lines."""
    t = Tables(spark, base_dir)
    return profile.completeness({"transactions": t.transactions, "transaction_items": t.transaction_items})


# -------------------------------------------------------------------- quality


def loyalty_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose card flag and customer id disagree."""
    return quality.loyalty_consistency(Tables(spark, base_dir).transactions)


def loyalty_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets by card flag and presence of a customer id."""
    return quality.loyalty_crosstab(Tables(spark, base_dir).transactions)


def loyalty_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets by payment method and card flag."""
    return quality.loyalty_by_payment(Tables(spark, base_dir).transactions)


def reconcile_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header amount against line subtotal per ticket."""
    t = Tables(spark, base_dir)
    return quality.reconcile_totals(t.transactions, t.transaction_items)


def mismatch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-versus-lines mismatches per status and overall."""
    t = Tables(spark, base_dir)
    return quality.mismatch_summary(quality.reconcile_totals(t.transactions, t.transaction_items))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus rows of the primary keys and of the (ticket, item) pair."""
    t = Tables(spark, base_dir)
    return quality.duplicate_keys(t.transactions, t.transaction_items)


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose (ticket, item) pair repeats."""
    return quality.duplicate_lines(Tables(spark, base_dir).transaction_items)


def duplicate_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge-or-keep decision for repeated lines."""
    return quality.duplicate_diagnosis(Tables(spark, base_dir).transaction_items)


def collapse_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines merged by ticket, item, price and promo flag."""
    return quality.collapse_duplicate_lines(Tables(spark, base_dir).transaction_items)


def amount_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero and negative ticket totals."""
    return quality.amount_validity(Tables(spark, base_dir).transactions)


def line_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid line prices and quantities and non-positive costs."""
    t = Tables(spark, base_dir)
    return quality.line_validity(t.transaction_items, t.products)


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key values without a parent row."""
    t = Tables(spark, base_dir)
    return quality.orphan_keys(t.transactions, t.transaction_items, t.products, t.vendors, t.stores, t.promotions)


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue items never sold."""
    t = Tables(spark, base_dir)
    return quality.unsold_products(t.products, t.transaction_items)


def daily_store_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed tickets per store-day with the data set's span."""
    return quality.daily_store_activity(Tables(spark, base_dir).transactions)


def activity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of days with completed sales per store."""
    return quality.activity_coverage(Tables(spark, base_dir).transactions)


def max_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of days without completed sales per store."""
    return quality.store_max_gap(Tables(spark, base_dir).transactions)


def gap_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores classed by their longest sales gap."""
    t = Tables(spark, base_dir)
    return quality.gap_alerts(t.transactions, t.stores)


def weekly_store_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly completed tickets of the 20 most active stores, zero-filled."""
    return quality.weekly_store_activity(Tables(spark, base_dir).transactions)


def pre_opening_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets dated before their store opened."""
    t = Tables(spark, base_dir)
    return quality.pre_opening_sales(t.transactions, t.stores)


def new_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores opened after the first sale in the data."""
    t = Tables(spark, base_dir)
    return quality.new_stores(t.transactions, t.stores)


def experiment_design(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores and dates per experiment arm."""
    return quality.experiment_design(Tables(spark, base_dir).promotions)


def double_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows of stores in two arms of one experiment."""
    return quality.double_assignment(Tables(spark, base_dir).promotions)


def assignment_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping assignment rows of one store."""
    return quality.assignment_overlaps(Tables(spark, base_dir).promotions)


def pretest_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean store GMV and tickets per arm before each experiment."""
    t = Tables(spark, base_dir)
    return quality.pretest_totals(t.transactions, t.promotions)


def ticket_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules broken by each ticket."""
    t = Tables(spark, base_dir)
    return quality.ticket_quality_flags(t.transactions, t.stores)


def line_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules broken by each line."""
    t = Tables(spark, base_dir)
    return quality.line_quality_flags(t.transaction_items, t.products)


def quality_audit_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole audit, write the findings table and return it."""
    t = Tables(spark, base_dir)
    findings = quality.quality_audit_findings(
        t.transactions, t.transaction_items, t.stores, t.products, t.vendors, t.promotions
    )
    path = run_dir(spark, "quality_audit_findings")
    findings.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------- cohorts and merchandise


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyal retention and ticket by cohort at offsets 0, 1, 2, 3 and 6."""
    return cohorts.cohort_retention(Tables(spark, base_dir).transactions)


def cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active loyal customers per cohort and month offset."""
    return cohorts.cohort_activity(Tables(spark, base_dir).transactions)


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention in wide form, offsets 0 to 6."""
    return cohorts.retention_matrix(cohorts.cohort_activity(Tables(spark, base_dir).transactions))


def retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average retention per month offset."""
    return cohorts.retention_curve(cohorts.cohort_activity(Tables(spark, base_dir).transactions))


def cohort_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean loyal ticket per cohort and offset."""
    return cohorts.cohort_ticket(Tables(spark, base_dir).transactions)


def loyalty_reactivation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyal customers who never came back after their first month."""
    t = Tables(spark, base_dir)
    return cohorts.loyalty_reactivation_list(t.transactions, t.transaction_items, t.products)


def loyalty_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend since joining per loyalty cohort, for customers who came back in the next month and those who did not."""
    return cohorts.loyalty_lifetime_value(Tables(spark, base_dir).transactions)


def ticket_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average loyal ticket per offset and its change from the first month."""
    return cohorts.ticket_trend(cohorts.cohort_ticket(Tables(spark, base_dir).transactions))


def customer_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct loyal customers per store and month."""
    return cohorts.customer_reach_approx(Tables(spark, base_dir).transactions)


def reach_rollup_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct loyal customers per region and quarter, from store-month sketches."""
    t = Tables(spark, base_dir)
    return cohorts.reach_rollup_by_region(cohorts.reach_sketches(t.transactions), t.stores)


def ticket_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ticket quantiles per format and month."""
    t = Tables(spark, base_dir)
    return merchandise.ticket_quantiles_approx(t.transactions, t.stores)


def vendor_category_gmroi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin, GMROI and risk band per vendor and category."""
    t = Tables(spark, base_dir)
    return merchandise.vendor_category_gmroi(t.transaction_items, t.transactions, t.products, t.vendors)


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms of lines and units per valid ticket, per format and month."""
    t = Tables(spark, base_dir)
    return merchandise.basket_size_distribution(t.transaction_items, t.transactions, t.stores)


def promo_basket_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket value and units with and without promotion per category."""
    t = Tables(spark, base_dir)
    return merchandise.promo_basket_uplift(t.transaction_items, t.transactions, t.products)


def basket_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that share baskets more often than chance."""
    t = Tables(spark, base_dir)
    return merchandise.basket_affinity(t.transactions, t.transaction_items)


def store_peer_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's last full month against its peers of the same format and size band."""
    t = Tables(spark, base_dir)
    return store_studies.store_peer_benchmark(t.transactions, t.stores)


def store_remodel_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV per m² before and after each remodel, against unchanged stores."""
    t = Tables(spark, base_dir)
    return store_studies.store_remodel_impact(t.transactions, t.stores, t.snapshots)


def store_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily GMV of each store for the next four weeks, and a backtest on the last four."""
    t = Tables(spark, base_dir)
    return store_studies.store_sales_forecast(t.transactions, t.stores)


def category_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category revenue Pareto."""
    t = Tables(spark, base_dir)
    return merchandise.category_pareto(t.transaction_items, t.transactions, t.products)


def category_pareto_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category revenue Pareto within each format."""
    t = Tables(spark, base_dir)
    return merchandise.category_pareto_by_format(t.transaction_items, t.transactions, t.products, t.stores)


def category_traffic_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of lines against share of revenue per category."""
    t = Tables(spark, base_dir)
    return merchandise.category_traffic_mix(t.transaction_items, t.transactions, t.products)


def stockout_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days without sales per store and item, with lost GMV."""
    t = Tables(spark, base_dir)
    return availability.stockout_events(t.transaction_items, t.transactions, t.stores, t.products, t.vendors)


def stockout_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the alerts on items that are missing today; return them."""
    t = Tables(spark, base_dir)
    path = os.path.join(run_dir(spark, "stockout_watch"), "alerts")
    availability.stockout_watch(t.transaction_items, t.transactions, t.stores, t.products, t.vendors).write.parquet(path)
    return spark.read.parquet(path)


def dense_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free daily revenue per store-item pair."""
    t = Tables(spark, base_dir)
    return availability.dense_daily_sales(t.transaction_items, t.transactions)


def _coverage(t: Tables) -> DataFrame:
    return availability.item_coverage(t.transaction_items, t.transactions, t.stores, t.products, t.vendors)


def item_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale-day coverage per store and item."""
    return _coverage(Tables(spark, base_dir))


def _coverage_base(t: Tables) -> DataFrame:
    return availability.coverage_base(t.transaction_items, t.transactions, t.stores, t.products, t.vendors)


def low_coverage_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-item pairs selling on under half their active days."""
    return availability.low_coverage_pairs(_coverage_base(Tables(spark, base_dir)))


def gmv_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost GMV of low-coverage pairs per category."""
    return availability.gmv_at_risk(availability.low_coverage_pairs(_coverage_base(Tables(spark, base_dir))))


def coverage_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of store-item coverage."""
    return availability.coverage_histogram(_coverage(Tables(spark, base_dir)))


def stockout_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with low coverage in some stores, classed supply or demand."""
    t = Tables(spark, base_dir)
    return availability.stockout_cause(_coverage(t), t.products, t.vendors)


def top_supply_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten supply-class items with the most affected stores."""
    t = Tables(spark, base_dir)
    return availability.top_supply_problems(availability.stockout_cause(_coverage(t), t.products, t.vendors))


# ---------------------------------------------------------------- experiments


def _arms(t: Tables) -> DataFrame:
    return experiments.clean_arms(t.promotions, t.stores)


def _panel(t: Tables) -> DataFrame:
    return experiments.store_week_panel(t.transactions, _arms(t))


def clean_arms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-to-arm table without doubly assigned or unknown stores."""
    return _arms(Tables(spark, base_dir))


def covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format mix and floor area per experiment arm."""
    t = Tables(spark, base_dir)
    return experiments.covariate_balance(_arms(t), t.stores)


def store_week_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-week GMV during each experiment."""
    return _panel(Tables(spark, base_dir))


def ab_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test on store-week GMV."""
    return experiments.ab_effect(_panel(Tables(spark, base_dir)))


def ab_effect_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test on one mean weekly GMV per store."""
    return experiments.ab_effect_by_store(_panel(Tables(spark, base_dir)))


def pretest_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test on the six weeks before each experiment."""
    t = Tables(spark, base_dir)
    return experiments.pretest_balance(experiments.pretest_panel(t.transactions, _arms(t)))


def ab_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Achieved power and stores needed."""
    return experiments.ab_power(experiments.ab_effect_by_store(_panel(Tables(spark, base_dir))))


def arm_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of store-week GMV per arm."""
    return experiments.arm_distribution(_panel(Tables(spark, base_dir)))


def arm_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean store GMV per week and arm."""
    return experiments.arm_weekly_trend(_panel(Tables(spark, base_dir)))


def effect_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket size against ticket count as driver of the effect."""
    return experiments.effect_decomposition(_panel(Tables(spark, base_dir)))


def ab_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per experiment from the store-level test."""
    return experiments.ab_decision(experiments.ab_effect_by_store(_panel(Tables(spark, base_dir))))


def ab_effect_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-week Welch test within each store format."""
    t = Tables(spark, base_dir)
    return experiments.ab_effect_by_segment(_panel(t), t.stores)


def diff_in_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test on each store's change from pre-test to test weeks."""
    t = Tables(spark, base_dir)
    arms = _arms(t)
    return experiments.diff_in_diff(
        experiments.pretest_panel(t.transactions, arms), experiments.store_week_panel(t.transactions, arms)
    )


def stratified_assignment(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Balanced control and treatment arms within each format."""
    return experiments.stratified_assignment(Tables(spark, base_dir).stores, seed)


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full readout of each promotion experiment."""
    t = Tables(spark, base_dir)
    return experiments.experiment_readout(t.transactions, t.promotions, t.stores)


# ------------------------------------------------------- warehouse and loads


MART_LOADED_AT = dt.datetime(2025, 6, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
FEED_RUN_AT = dt.datetime(2025, 6, 8, 12, 0, 0, tzinfo=dt.timezone.utc)
PSEUDONYM_SALT = "retail-salt-01"


def _dim_store(t: Tables) -> DataFrame:
    return warehouse.dim_store_scd2(t.stores, t.snapshots)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar 2020-2030 with holiday flags per country."""
    return warehouse.dim_date(spark, Tables(spark, base_dir).holidays)


def dim_store_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned store dimension."""
    return _dim_store(Tables(spark, base_dir))


def store_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store version in force on each ticket's sale date."""
    t = Tables(spark, base_dir)
    return warehouse.store_as_of(t.transactions, _dim_store(t))


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with the anonymous member."""
    return warehouse.dim_customer(Tables(spark, base_dir).transactions)


def dim_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor dimension."""
    return warehouse.dim_vendor(Tables(spark, base_dir).vendors)


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with vendor keys."""
    t = Tables(spark, base_dir)
    return warehouse.dim_product(t.products, t.vendors)


def dim_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion assignment dimension."""
    t = Tables(spark, base_dir)
    return warehouse.dim_promotion(t.promotions, _dim_store(t))


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the header fact partitioned by sale month and return it."""
    t = Tables(spark, base_dir)
    path = os.path.join(run_dir(spark, "fact_transactions"), "fact_transactions")
    fact = warehouse.fact_transactions(t.transactions, _dim_store(t), MART_LOADED_AT)
    fact.write.mode("overwrite").partitionBy("sale_month").parquet(path)
    return spark.read.parquet(path).drop("sale_month")


def _write_lines(fact: DataFrame, path: str) -> None:
    """Write the line fact by sale month. It is the largest table, and Zstandard stores its ids and keys in less space than the default."""
    fact.write.mode("overwrite").option("compression", "zstd").partitionBy("sale_month").parquet(path)


def fact_transaction_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the line fact partitioned by sale month, reload it keeping frozen costs, and return it."""
    t = Tables(spark, base_dir)
    root = run_dir(spark, "fact_transaction_items")
    heads = warehouse.fact_transactions(t.transactions, _dim_store(t), MART_LOADED_AT)
    first, second = os.path.join(root, "load-1"), os.path.join(root, "load-2")
    _write_lines(warehouse.fact_transaction_items(t.transaction_items, heads, t.products), first)
    _write_lines(warehouse.fact_transaction_items(t.transaction_items, heads, t.products, stored=spark.read.parquet(first)), second)
    return spark.read.parquet(second).drop("sale_month")


def load_star_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the whole star schema; return one row per table with its row count."""
    t = Tables(spark, base_dir)
    root = run_dir(spark, "load_star_marts")
    dim_store = _dim_store(t)
    dims = {
        "dim_date": warehouse.dim_date(spark, t.holidays),
        "dim_store": dim_store,
        "dim_customer": warehouse.dim_customer(t.transactions),
        "dim_vendor": warehouse.dim_vendor(t.vendors),
        "dim_product": warehouse.dim_product(t.products, t.vendors),
        "dim_promotion": warehouse.dim_promotion(t.promotions, dim_store),
    }
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
    stored_store = spark.read.parquet(os.path.join(root, "dim_store"))
    heads_path = os.path.join(root, "fact_transactions")
    warehouse.fact_transactions(t.transactions, stored_store, MART_LOADED_AT).write.mode("overwrite").partitionBy(
        "sale_month"
    ).parquet(heads_path)
    heads = spark.read.parquet(heads_path)
    lines_path = os.path.join(root, "fact_transaction_items")
    _write_lines(warehouse.fact_transaction_items(t.transaction_items, heads, t.products), lines_path)
    out = None
    for name in [*dims, "fact_transactions", "fact_transaction_items"]:
        part = spark.read.parquet(os.path.join(root, name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        ).withColumn("path", F.lit(os.path.join(root, name)))
        out = part if out is None else out.unionByName(part)
    return out


def stage_feed_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine and the staged feed; return the staged tickets."""
    feed = Tables(spark, base_dir).ticket_feed
    root = run_dir(spark, "stage_feed_tickets")
    loads.feed_quarantine(feed).write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    loads.stage_feed_tickets(feed).write.mode("overwrite").parquet(os.path.join(root, "staged"))
    return spark.read.parquet(os.path.join(root, "staged"))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that cannot be loaded, with reasons."""
    return loads.feed_quarantine(Tables(spark, base_dir).ticket_feed)


def lookback_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows loaded in the 48 hours before the run time."""
    return loads.lookback_batch(Tables(spark, base_dir).ticket_feed, FEED_RUN_AT)


def land_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the feed into the raw layer with a streaming copy, twice; the second run adds nothing."""
    root = run_dir(spark, "land_raw")
    raw, checkpoint = os.path.join(root, "raw"), os.path.join(root, "_checkpoint")
    for _ in range(2):
        ticket_streams.land_raw_stream(
            ticket_streams.feed_stream(spark, f"{base_dir}/{FEED}"), raw, checkpoint
        ).awaitTermination()
    return spark.read.parquet(raw).select(*loads.FEED_COLUMNS, "_loaded_date")


def upsert_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the staged feed into the header table at a fixed run time; applied twice, same rows."""
    t = Tables(spark, base_dir)
    root = run_dir(spark, "upsert_transactions")
    table = os.path.join(root, "transactions")
    loads.write_header_table(loads.header_target(t.transactions), table)
    batch_path = os.path.join(root, "batch")
    loads.stage_feed_tickets(t.ticket_feed).write.mode("overwrite").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    run_at = warehouse.loaded_at_literal(FEED_RUN_AT)
    for _ in range(2):
        loads.upsert_partitions(spark, table, batch, None, run_at)
    return loads.table_rows(spark, table)


def hourly_ticket_load(spark: SparkSession, base_dir: str, enforce_gate: bool = False) -> DataFrame:
    """Load the landing feed into a header table that starts as the extract; return the table.

    With ``enforce_gate`` a failing GMV gate stops the load before it writes
    anything; otherwise the gate's result is written beside the table.
    """
    t = Tables(spark, base_dir)
    root = run_dir(spark, "hourly_ticket_load")
    start = loads.header_target(t.transactions)
    return ticket_loads.hourly_load(start, t.ticket_feed, f"{base_dir}/{FEED}", t.transaction_items, root, enforce_gate)


def nightly_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landing headers and lines night by night into tables that start as the extract; return the ledger of runs."""
    t = Tables(spark, base_dir)
    return nightly.nightly_sales_load(t.transactions, t.transaction_items, t.ticket_feed, t.ticket_item_feed, run_dir(spark, "nightly_sales_load"))


def dashboard_weekly_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly headline figures and their changes for every choice of a format and a country filter."""
    t = Tables(spark, base_dir)
    return dashboard.dashboard_weekly_cube(t.transactions, t.stores)


def kpi_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space productivity, comparable growth and loyalty penetration per store by week, month and quarter."""
    t = Tables(spark, base_dir)
    return dashboard.kpi_period_report(t.transactions, t.stores)


def stream_ticket_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing feed into the header table, stopping and restarting once; return the table."""
    t = Tables(spark, base_dir)
    root = run_dir(spark, "stream_ticket_upsert")
    table = os.path.join(root, "transactions")
    loads.write_header_table(loads.header_target(t.transactions), table)
    checkpoint = os.path.join(root, "_checkpoint")
    for _ in range(2):
        ticket_streams.stream_ticket_upsert(
            ticket_streams.feed_stream(spark, f"{base_dir}/{FEED}"),
            table, os.path.join(root, "quarantine"), checkpoint, os.path.join(root, "_work"),
        ).awaitTermination()
    return loads.table_rows(spark, table).select(*loads.HEADER_COLUMNS)


def stream_store_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into the store-day activity monitor; return the monitor table."""
    root = run_dir(spark, "stream_store_daily_activity")
    monitor = os.path.join(root, "monitor")
    for _ in range(2):
        ticket_streams.stream_store_daily_activity(
            ticket_streams.feed_stream(spark, f"{base_dir}/{FEED}"),
            monitor, os.path.join(root, "_checkpoint"), os.path.join(root, "_work"),
        ).awaitTermination()
    return spark.read.parquet(monitor).select("store_id", "sale_day", "tickets", "rows")


def gmv_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-day GMV under each rival definition."""
    t = Tables(spark, base_dir)
    return loads.gmv_reconciliation(t.transactions, t.transaction_items)


def gmv_consistency_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header against line GMV of valid tickets, pass or fail."""
    t = Tables(spark, base_dir)
    return loads.gmv_consistency_gate(t.transactions, t.transaction_items)


def feed_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: how late landing-feed rows and new tickets arrive against the 2-hour and 48-hour design."""
    t = Tables(spark, base_dir)
    return monitoring.feed_arrival_lag(t.ticket_feed, t.transactions)


def store_activity_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-days under 20% of the trailing 30-day mean."""
    t = Tables(spark, base_dir)
    return monitoring.store_activity_monitor(t.transactions, t.stores)


def store_outage_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the activity monitor's alerts, twice; return the outages that they form."""
    t = Tables(spark, base_dir)
    root = run_dir(spark, "store_outage_log")
    monitoring.store_outage_log(t.transactions, t.stores, root)
    return monitoring.store_outage_log(t.transactions, t.stores, root)


def pseudonymize_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets with hashed customer ids; the mapping is written apart."""
    data, mapping = governance.pseudonymize(Tables(spark, base_dir).transactions, PSEUDONYM_SALT)
    mapping.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "pseudonymize_customers"), "mapping"))
    return data


def mask_columns(spark: SparkSession, base_dir: str, user: str = "usr_001") -> DataFrame:
    """Tickets with customer id and payment method redacted for non-stewards."""
    t = Tables(spark, base_dir)
    tx = t.transactions.select("transaction_id", "transaction_date", "store_id", "customer_id", "payment_method", "total_amount", "status")
    return governance.mask_columns(tx, t.grants, user)


def scope_rows(spark: SparkSession, base_dir: str, user: str = "usr_001") -> DataFrame:
    """Tickets a user may see through their grants."""
    t = Tables(spark, base_dir)
    tx = t.transactions.select("transaction_id", "transaction_date", "store_id", "total_amount", "status")
    return governance.scope_rows(tx, t.stores, t.grants, user)


def kpi_gmv_per_sqm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly GMV per m² per store against a +5% yearly target."""
    t = Tables(spark, base_dir)
    return kpis.kpi_gmv_per_sqm(t.transactions, t.stores)


def kpi_comp_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly same-store growth with target status."""
    t = Tables(spark, base_dir)
    return kpis.kpi_comp_growth(t.transactions, t.stores)


def kpi_avg_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly average ticket per format against format targets."""
    t = Tables(spark, base_dir)
    return kpis.kpi_avg_ticket(t.transactions, t.stores)


def kpi_m1_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-month retention of each loyal cohort."""
    return kpis.kpi_m1_retention(Tables(spark, base_dir).transactions)


def kpi_loyalty_penetration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of card tickets per store and month."""
    return kpis.kpi_loyalty_penetration(Tables(spark, base_dir).transactions)


def kpi_health_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly store health index."""
    t = Tables(spark, base_dir)
    return kpis.kpi_health_index(t.transactions, t.stores)


def kpi_vendor_gmroi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly GMROI per vendor."""
    t = Tables(spark, base_dir)
    return kpis.kpi_vendor_gmroi(t.transaction_items, t.transactions, t.products, t.vendors)


def kpi_stockout_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly stock-out rate per vendor."""
    t = Tables(spark, base_dir)
    return kpis.kpi_stockout_rate(t.transaction_items, t.transactions, t.stores, t.products, t.vendors)


def kpi_p75_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline GMV per m² target per format."""
    t = Tables(spark, base_dir)
    return kpis.kpi_p75_targets(t.transactions, t.stores)


def kpi_region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV per m², average ticket and loyalty penetration per region and month."""
    t = Tables(spark, base_dir)
    return kpis.kpi_region_rollup(t.transactions, t.stores)


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight KPIs with targets and status in one long table."""
    t = Tables(spark, base_dir)
    return kpis.kpi_scorecard(t.transactions, t.transaction_items, t.stores, t.products, t.vendors)


def kpi_guardrails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaches of the bad-data checks guarding the KPIs."""
    t = Tables(spark, base_dir)
    return kpis.kpi_guardrails(t.transactions, t.transaction_items, t.stores, t.products, t.vendors)
