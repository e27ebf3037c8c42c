"""Store-level promotion experiments: clean arms, weekly panels and Welch tests.

Tickets are reduced to store-day sums before they meet the (small) assignment
table, then to store-week rows; every test statistic is a column of a per-arm
aggregate of count, mean and sample variance, so no sample is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import days_between, iso_week, iso_week_monday, money, ratio, valid
from shelfscope.functions.stats import (
    CONTROL,
    TREATMENT,
    arm_moments,
    normal_cdf,
    normal_quantile,
    welch,
    welch_table,
)
from shelfscope.operators.quality import doubly_assigned

FORMATS = {"n_hiper": "HIPERMERCADO", "n_super": "SUPERMERCADO", "n_descuento": "DESCUENTO", "n_express": "EXPRESS"}


def clean_arms(promos: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per experiment and store with its single arm and the experiment's dates.

    Stores placed in two arms of one experiment and rows naming unknown stores
    are dropped; repeated rows collapse.
    """
    span = promos.groupBy("promo_name").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return (
        promos.select("promo_name", "store_id", "variant")
        .distinct()
        .join(doubly_assigned(promos).select("store_id", "promo_name"), ["store_id", "promo_name"], "left_anti")
        .join(stores.select("store_id"), "store_id", "left_semi")
        .join(span, "promo_name")
        .select("promo_name", "store_id", "variant", "start_date", "end_date")
    )


def covariate_balance(arms: DataFrame, stores: DataFrame) -> DataFrame:
    """Format counts, mean floor area and recently opened stores per experiment arm."""
    joined = arms.join(stores.select("store_id", "format", "size_sqm", "opening_date"), "store_id")
    fmt = F.col("format")
    return joined.groupBy("promo_name", "variant").agg(
        F.count(F.lit(1)).alias("stores"),
        *[F.count_if(fmt == F.lit(v)).alias(k) for k, v in FORMATS.items()],
        F.avg(F.col("size_sqm").cast("double")).alias("mean_size_sqm"),
        F.count_if(F.col("opening_date") > F.date_sub("start_date", 365)).alias("stores_opened_late"),
    )


def store_daily_sales(tx: DataFrame) -> DataFrame:
    """Valid GMV and tickets per store and day."""
    return (
        tx.filter(valid())
        .groupBy("store_id", "transaction_date")
        .agg(F.sum("total_amount").alias("_gmv"), F.count(F.lit(1)).alias("_tickets"))
    )


def week_panel(daily: DataFrame, arms: DataFrame, lo: F.Column, hi: F.Column) -> DataFrame:
    """GMV, tickets and mean ticket per experiment, arm store and ISO week, over dates in [lo, hi].

    ``lo`` and ``hi`` are expressions over the arm columns. Weeks without sales
    are absent; ``days_in_week`` counts the days of the week inside the window.
    """
    windowed = arms.select("promo_name", "store_id", "variant", lo.alias("_lo"), hi.alias("_hi"))
    rows = daily.join(windowed, "store_id").filter(F.col("transaction_date").between(F.col("_lo"), F.col("_hi")))
    per = rows.groupBy("promo_name", "store_id", "variant", iso_week("transaction_date").alias("iso_week"), "_lo", "_hi").agg(
        money(F.sum("_gmv")).alias("gmv"),
        F.sum("_tickets").cast("bigint").alias("tickets"),
        iso_week_monday(F.min("transaction_date")).alias("_monday"),
    )
    inside = days_between(F.least(F.date_add("_monday", 6), F.col("_hi")), F.greatest(F.col("_monday"), F.col("_lo"))) + 1
    return per.select(
        "promo_name", "store_id", "variant", "iso_week", "gmv", "tickets",
        ratio("gmv", "tickets").alias("avg_ticket"),
        inside.cast("int").alias("days_in_week"),
    )


def within_windows(tx: DataFrame, arms: DataFrame, lo: F.Column, hi: F.Column) -> DataFrame:
    """Tickets dated between the earliest ``lo`` and the latest ``hi`` of all arms.

    The two bounds come from the small assignment table and are used as
    literals, so the date filter reaches the Parquet scan and the panel reads
    only the weeks around the experiments, not the whole sales history. The
    exact per-arm window is applied afterwards by :func:`week_panel`.
    """
    row = arms.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi")).first()
    first, last = (None, None) if row is None else (row["lo"], row["hi"])
    d = F.col("transaction_date")
    return tx.filter(d.between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def store_week_panel(tx: DataFrame, arms: DataFrame) -> DataFrame:
    """Store-week panel during each experiment, [start, end] inclusive."""
    lo, hi = F.col("start_date"), F.col("end_date")
    return week_panel(store_daily_sales(within_windows(tx, arms, lo, hi)), arms, lo, hi)


def pretest_panel(tx: DataFrame, arms: DataFrame, weeks: int = 6) -> DataFrame:
    """Store-week panel over the ``weeks`` weeks before each experiment, [start - 7·weeks, start)."""
    lo, hi = F.date_sub("start_date", 7 * weeks), F.date_sub("start_date", 1)
    return week_panel(store_daily_sales(within_windows(tx, arms, lo, hi)), arms, lo, hi)


def ab_effect(panel: DataFrame, metric: str = "gmv") -> DataFrame:
    """Welch test of treatment against control on store-week values, per experiment."""
    return welch_table(arm_moments(panel, ["promo_name"], metric), ["promo_name"])


def store_means(panel: DataFrame, metric: str = "gmv") -> DataFrame:
    """One mean per experiment and store, the unit of randomisation."""
    return panel.groupBy("promo_name", "store_id", "variant").agg(F.avg(F.col(metric).cast("double")).alias(metric))


def ab_effect_by_store(panel: DataFrame, metric: str = "gmv") -> DataFrame:
    """The Welch test on one mean weekly value per store."""
    return ab_effect(store_means(panel, metric), metric)


def pretest_balance(pre_panel: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch test on pre-test store-week GMV; balanced when ``p >= alpha``."""
    eff = ab_effect(pre_panel)
    return eff.select(
        "promo_name", "n_control", "n_treatment", "mean_control", "mean_treatment",
        F.col("lift_pct").alias("diff_pct"), "t_stat", "df", "p_value",
        (F.col("p_value") >= alpha).alias("balanced"),
    )


def ab_power(by_store: DataFrame, alpha: float = 0.05, target: float = 0.8) -> DataFrame:
    """Achieved power of the store-level test and stores per arm needed for ``target`` power."""
    z = normal_quantile(1 - alpha / 2)
    z_power = normal_quantile(target)
    d = F.abs(F.col("cohens_d"))
    n_t, n_c = F.col("n_treatment").cast("double"), F.col("n_control").cast("double")
    delta = d * F.sqrt(F.try_divide(n_t * n_c, n_t + n_c))
    power = F.lit(1.0) - normal_cdf(F.lit(z) - delta) + normal_cdf(F.lit(-z) - delta)
    needed = F.when(d > 0, F.ceil(F.lit(2.0) * F.pow(F.lit(z + z_power) / d, 2))).cast("bigint")
    return by_store.select(
        "promo_name", d.alias("abs_d"), power.alias("power"), needed.alias("stores_needed"),
        (power < target).alias("underpowered"),
    )


def arm_distribution(panel: DataFrame, metric: str = "gmv") -> DataFrame:
    """Quartiles, whiskers and outlier count of store-week values per arm."""
    arm = Window.partitionBy("promo_name", "variant")
    x = F.col(metric).cast("double")
    q = panel.select(
        "promo_name", "variant", x.alias("_x"),
        F.percentile(x, F.lit(0.25)).over(arm).alias("q1"),
        F.percentile(x, F.lit(0.5)).over(arm).alias("median"),
        F.percentile(x, F.lit(0.75)).over(arm).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    return q.groupBy("promo_name", "variant", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("whisker_high"),
        F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("outliers"),
    ).select("promo_name", "variant", "n", "q1", "median", "q3", iqr.alias("iqr"), "whisker_low", "whisker_high", "outliers")


def arm_weekly_trend(panel: DataFrame) -> DataFrame:
    """Mean store GMV per ISO week and arm."""
    return panel.groupBy("promo_name", "iso_week", "variant").agg(
        F.count(F.lit(1)).alias("stores"), F.avg(F.col("gmv").cast("double")).alias("mean_gmv")
    )


def effect_decomposition(panel: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch tests on ticket size and on ticket count, and which of them drives the effect."""
    long = panel.select(
        "promo_name", "variant",
        F.explode(
            F.array(
                F.struct(F.lit("avg_ticket").alias("metric"), F.col("avg_ticket").cast("double").alias("value")),
                F.struct(F.lit("tickets").alias("metric"), F.col("tickets").cast("double").alias("value")),
            )
        ).alias("_m"),
    ).select("promo_name", "variant", "_m.metric", "_m.value")
    w = welch()
    tests = arm_moments(long, ["promo_name", "metric"], "value").select(
        "promo_name", "metric",
        F.col("m_c").alias("mean_control"), F.col("m_t").alias("mean_treatment"),
        w["lift_pct"].alias("lift_pct"), w["t_stat"].alias("t_stat"), w["p_value"].alias("p_value"),
    ).withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    per = Window.partitionBy("promo_name")
    tick = F.max(F.when(F.col("metric") == "avg_ticket", F.col("significant"))).over(per)
    freq = F.max(F.when(F.col("metric") == "tickets", F.col("significant"))).over(per)
    return tests.withColumn(
        "driver",
        F.when(tick & freq, F.lit("AMBOS"))
        .when(tick, F.lit("TICKET"))
        .when(freq, F.lit("FRECUENCIA"))
        .otherwise(F.lit("NINGUNO")),
    )


def ab_decision(effect: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Significance, direction, effect size and verdict from a store-level test."""
    sig = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    diff, d = F.col("diff"), F.abs(F.col("cohens_d"))
    return effect.select(
        "promo_name", "p_value", "cohens_d",
        sig.alias("significant"),
        F.when(diff > 0, F.lit("POSITIVO")).when(diff < 0, F.lit("NEGATIVO")).otherwise(F.lit("NULO")).alias("direction"),
        F.when(d < 0.2, F.lit("PEQUENO")).when(d < 0.5, F.lit("MEDIANO")).otherwise(F.lit("GRANDE")).alias("size"),
        F.when(sig & (diff < 0), F.lit("RECHAZAR"))
        .when(sig & (diff > 0), F.lit("ADOPTAR"))
        .otherwise(F.lit("NO_CONCLUYENTE"))
        .alias("verdict"),
    )


def ab_effect_by_segment(panel: DataFrame, stores: DataFrame, by: str = "format") -> DataFrame:
    """The store-week Welch test within each store segment."""
    seg = panel.join(stores.select("store_id", by), "store_id")
    return welch_table(arm_moments(seg, ["promo_name", by], "gmv"), ["promo_name", by]).drop("ci_low", "ci_high")


def diff_in_diff(pre_panel: DataFrame, panel: DataFrame) -> DataFrame:
    """Welch test on each store's change in mean weekly GMV from the pre-test weeks to the test weeks."""
    pre = store_means(pre_panel).withColumnRenamed("gmv", "_pre")
    post = store_means(panel).withColumnRenamed("gmv", "_post")
    change = pre.join(post, ["promo_name", "store_id", "variant"]).select(
        "promo_name", "store_id", "variant", (F.col("_post") - F.col("_pre")).alias("change")
    )
    return welch_table(arm_moments(change, ["promo_name"], "change"), ["promo_name"]).select(
        "promo_name", "n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "t_stat", "df",
        "p_value", "cohens_d",
    )


def stratified_assignment(stores: DataFrame, seed: int, by: str = "format") -> DataFrame:
    """Equal-sized control and treatment arms within each segment, reproducible from ``seed``.

    Stores are ordered within their segment by a seeded SHA-256 of the id and
    alternate between arms, so arm sizes differ by at most one and the result
    does not depend on row order or partitioning.
    """
    order = Window.partitionBy(by).orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("store_id")), 256), "store_id")
    rn = F.row_number().over(order)
    return stores.select(
        "store_id", by, F.when(rn % 2 == 1, F.lit(CONTROL)).otherwise(F.lit(TREATMENT)).alias("variant")
    )


def experiment_readout(tx: DataFrame, promos: DataFrame, stores: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row per experiment: arms, pre-test balance, store-level test, power and verdict."""
    arms = clean_arms(promos, stores)
    panel = store_week_panel(tx, arms)
    sizes = arms.groupBy("promo_name").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.count_if(F.col("variant") == CONTROL).alias("control_stores"),
        F.count_if(F.col("variant") == TREATMENT).alias("treatment_stores"),
    )
    balance = pretest_balance(pretest_panel(tx, arms), alpha).select(
        "promo_name", F.col("p_value").alias("pretest_p_value"), "balanced"
    )
    by_store = ab_effect_by_store(panel)
    power = ab_power(by_store, alpha).select("promo_name", "power", "stores_needed", "underpowered")
    decision = ab_decision(by_store, alpha).select("promo_name", "significant", "direction", "size", "verdict")
    effect = by_store.select("promo_name", "mean_control", "mean_treatment", "diff", "lift_pct", "t_stat", "p_value", "ci_low", "ci_high", "cohens_d")
    return (
        sizes.join(balance, "promo_name", "left")
        .join(effect, "promo_name", "left")
        .join(power, "promo_name", "left")
        .join(decision, "promo_name", "left")
    )
