"""Programme evaluation: ownership, campaign alignment, conversion and pre/post cohorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.functions.time import month_start, whole_days_between
from cardlift.operators import cohorts, stats
from cardlift.operators.range_join import latest_prior_gap
from cardlift.plans.context import CONTROL_DATE, PILOT_CAMPAIGN, Run
from cardlift.session import ensure_checkpoint_dir

DAY_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95]
METRICS = ["tx_count", "total_amount", "active_days"]


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a per-member table that two aggregations read, so its plan runs once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def card_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder: physical card, virtual card, ownership group."""
    return cohorts.card_ownership(Run(spark, data_dir).cards)


def _id_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer join of two distinct id sets, with membership flags."""
    a = a.select("cliente_id").where(F.col("cliente_id").isNotNull()).distinct().withColumn("_in_a", F.lit(True))
    b = b.select("cliente_id").where(F.col("cliente_id").isNotNull()).distinct().withColumn("_in_b", F.lit(True))
    j = a.join(b, "cliente_id", "full_outer")
    return j.select(F.coalesce("_in_a", F.lit(False)).alias("in_a"), F.coalesce("_in_b", F.lit(False)).alias("in_b"))


def holder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, card holders, and customers without a card (two definitions)."""
    run = Run(spark, data_dir)
    flags = _id_overlap(run.master, run.holders)
    return flags.agg(
        F.count_if("in_a").alias("customers"),
        F.count_if("in_b").alias("card_holders"),
        (F.count_if("in_a") - F.count_if("in_b")).alias("without_card_by_difference"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("without_card"),
    )


def pilot_campaign_summary(spark: SparkSession, data_dir: str, campaign: str = PILOT_CAMPAIGN) -> DataFrame:
    """Contacts, customers, first and last contact and response split of one campaign."""
    c = Run(spark, data_dir).pilot_contacts(campaign)
    return c.agg(
        F.lit(campaign).alias("campaign"),
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("cliente_id").alias("customers"),
        F.min("fecha_contacto").alias("first_contact"),
        F.max("fecha_contacto").alias("last_contact"),
        _count_if(F.col("respondio")).alias("responded_true"),
        _count_if(~F.col("respondio")).alias("responded_false"),
        _count_if(F.col("respondio").isNull()).alias("responded_null"),
    )


def campaign_response_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and response rate of each campaign and channel; unknown responses are left out of the rate."""
    responded = F.col("respondio")
    out = Run(spark, data_dir).contacts.groupBy("campana", "canal").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("cliente_id").alias("customers"),
        _count_if(responded).alias("responded"),
        _count_if(~responded).alias("not_responded"),
        _count_if(responded.isNull()).alias("unknown"),
    )
    return out.withColumn("response_rate", F.try_divide(F.col("responded").cast("double"), F.col("responded") + F.col("not_responded")))


def campaign_holder_overlap(spark: SparkSession, data_dir: str, campaign: str = PILOT_CAMPAIGN) -> DataFrame:
    """Campaign audience against physical card holders: sizes, intersection, differences."""
    run = Run(spark, data_dir)
    flags = _id_overlap(run.pilot_contacts(campaign), run.physical_cards())
    return flags.agg(
        F.count_if("in_a").alias("campaign_customers"),
        F.count_if("in_b").alias("physical_customers"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("campaign_only"),
        F.count_if(~F.col("in_a") & F.col("in_b")).alias("physical_only"),
    )


def monthly_event_counts(spark: SparkSession, data_dir: str, campaign: str = PILOT_CAMPAIGN) -> DataFrame:
    """Rows per month for pilot contacts, physical issues and physical activations."""
    run = Run(spark, data_dir)
    phys = run.physical_cards()
    series = [
        run.pilot_contacts(campaign).select(F.lit("pilot_contacts").alias("series"), F.col("fecha_contacto").alias("ts")),
        phys.select(F.lit("physical_issues").alias("series"), F.col("fecha_emision").alias("ts")),
        phys.select(F.lit("physical_activations").alias("series"), F.col("fecha_activacion").alias("ts")),
    ]
    events = reduce(DataFrame.unionByName, series).where(F.col("ts").isNotNull())
    return events.groupBy("series", month_start(F.col("ts")).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def _issue_anchors(run: Run) -> DataFrame:
    return run.holders.where(F.col("first_physical_issue").isNotNull()).select(
        "cliente_id", F.col("first_physical_issue").alias("issue_date")
    )


def prior_contact_gap(spark: SparkSession, data_dir: str, campaign: str = PILOT_CAMPAIGN) -> DataFrame:
    """As-of join: whole days from the latest pilot contact at or before the first physical issue."""
    run = Run(spark, data_dir)
    return latest_prior_gap(
        _issue_anchors(run), run.pilot_contacts(campaign), "cliente_id", "issue_date", "fecha_contacto",
        out="days_before_issue",
    )


def contact_alignment_funnel(
    spark: SparkSession, data_dir: str, campaign: str = PILOT_CAMPAIGN, horizons=(30, 60, 90)
) -> DataFrame:
    """Holders contacted at all, before issue, and within each horizon before issue."""
    run = Run(spark, data_dir)
    anchors = _issue_anchors(run)
    contacts = (
        run.pilot_contacts(campaign)
        .where(F.col("cliente_id").isNotNull() & F.col("fecha_contacto").isNotNull())
        .select(F.col("cliente_id").alias("_k"), F.col("fecha_contacto").alias("_ts"))
        .distinct()
    )
    j = anchors.join(contacts, anchors["cliente_id"] == contacts["_k"], "left")
    per = j.groupBy("cliente_id").agg(
        F.bool_or(F.col("_ts").isNotNull()).alias("any_contact"),
        F.min(F.when(F.col("_ts") <= F.col("issue_date"), whole_days_between(F.col("issue_date"), F.col("_ts")))).alias("g"),
    )
    metrics = [
        ("physical_customers_with_issue_date", F.lit(True)),
        ("campaign_overlap", F.col("any_contact")),
        ("prior_campaign_contact", F.col("g").isNotNull()),
    ] + [(f"contact_within_{h}_days", F.col("g").between(0, h)) for h in horizons]
    wide = per.agg(*[_count_if(cond).alias(name) for name, cond in metrics])
    total = F.col("physical_customers_with_issue_date").cast("double")
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("customers"),
            F.try_divide(F.col(name).cast("double"), total).alias("pct_physical"),
        )
        for name, _ in metrics
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_m")).select("_m.*")


def activation_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from physical issue to activation: negatives and distribution."""
    phys = Run(spark, data_dir).physical_cards().where(F.col("fecha_activacion").isNotNull())
    d = phys.select(whole_days_between(F.col("fecha_activacion"), F.col("fecha_emision")).alias("delay"))
    return d.agg(
        F.count(F.lit(1)).alias("activated_cards"),
        _count_if(F.col("delay") < 0).alias("negative_delays"),
        *stats.describe_aggs("delay", DAY_PERCENTILES, names=["p25", "p50", "p75", "p90", "p95"]),
    )


def follow_up_coverage(spark: SparkSession, data_dir: str, horizon: int = 60) -> DataFrame:
    """Days of transaction data after each physical issue; cards short of the post window."""
    run = Run(spark, data_dir)
    # As microseconds: a Python time would pass through the local time zone.
    last = run.transactions.agg(F.unix_micros(F.max("fecha"))).first()[0]
    phys = run.physical_cards().where(F.col("fecha_emision").isNotNull())
    post = phys.select(whole_days_between(F.timestamp_micros(F.lit(last).cast("long")), F.col("fecha_emision")).alias("post_days"))
    out = post.agg(
        F.count(F.lit(1)).alias("cards"),
        *stats.describe_aggs("post_days", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]),
        _count_if(F.col("post_days") < horizon).alias("under_horizon"),
    )
    return out.select("cards", "mean", "std", "min", "p25", "p50", "p75", "max", "under_horizon")


def median_treated_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median physical issue time of customers holding both card kinds."""
    return _median_issue(Run(spark, data_dir))


def median_issue_of(run: Run):
    """The treated median issue time as a value (one row, one number), for a derived control date."""
    return _median_issue(run).first()["median_issue"]


def _median_issue(run: Run) -> DataFrame:
    treated = run.holders.where(F.col("card_group") == cohorts.BOTH).select("cliente_id")
    issues = run.physical_cards().where(F.col("fecha_emision").isNotNull()).join(treated, "cliente_id", "left_semi")
    micros = issues.select(F.unix_micros(F.col("fecha_emision")).alias("us"))
    # Exact median by a distributed sort: issue times are nearly all distinct.
    median = stats.exact_quantiles(micros, "us", [0.5], names=["m"])
    counts = micros.agg(F.count(F.lit(1)).alias("cards"))
    out = stats.merge_rows([counts, median])
    return out.select(
        F.col("cards").cast("long").alias("cards"),
        F.timestamp_micros(F.floor(F.col("m")).cast("long")).alias("median_issue"),
    )


def pilot_cohort(
    spark: SparkSession, data_dir: str, control_date: str = CONTROL_DATE, drop_null_anchors: bool = False
) -> DataFrame:
    """Treated and control members with each one's time zero.

    ``control_date`` is a time, or ``MEDIAN_TREATED_ISSUE`` to use the treated
    median issue time; ``drop_null_anchors`` removes treated members without
    any physical issue time.
    """
    return Run(spark, data_dir).cohort(control_date, drop_null_anchors)


def cohort_pre_metrics(spark: SparkSession, data_dir: str, window: int = 60) -> DataFrame:
    """Per member, activity in the window before the index date."""
    run = Run(spark, data_dir)
    return cohorts.pre_period_metrics(run.cohort(), run.transactions, window)


def cohort_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: members, mean and median of pre-period activity, rounded half to even."""
    run = Run(spark, data_dir)
    pre = _materialized(cohorts.pre_period_metrics(run.cohort(), run.transactions))
    r = lambda c: F.bround(c, 2)
    # Counts have few distinct values (in-memory median); amounts take the distributed exact median.
    counts = pre.groupBy("cohort_group").agg(
        F.count_distinct("cliente_id").alias("customers"),
        F.avg("pre_tx_count").alias("mean_tx"),
        F.median("pre_tx_count").alias("median_tx"),
        F.avg("pre_total_amount").alias("mean_amount"),
        F.avg("pre_active_days").alias("mean_active_days"),
    )
    amount = stats.exact_quantiles(pre, "pre_total_amount", [0.5], ["cohort_group"], names=["median_amount"])
    out = counts.join(amount, "cohort_group", "left")
    return out.select(
        "cohort_group", "customers", r(F.col("mean_tx")).alias("mean_tx"), r(F.col("median_tx")).alias("median_tx"),
        r(F.col("mean_amount")).alias("mean_amount"), r(F.col("median_amount")).alias("median_amount"),
        r(F.col("mean_active_days")).alias("mean_active_days"),
    )


def standardized_mean_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance check: standardised mean difference of each pre-period metric."""
    run = Run(spark, data_dir)
    pre = cohorts.pre_period_metrics(run.cohort(), run.transactions)
    return stats.standardized_mean_difference(
        pre, "cohort_group", cohorts.TREATED, cohorts.CONTROL, ["pre_tx_count", "pre_total_amount", "pre_active_days"]
    )


def physical_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical cards issued, activated at any time, and the rate."""
    phys = Run(spark, data_dir).physical_cards()
    out = phys.agg(
        F.count(F.lit(1)).alias("issued"), _count_if(F.col("fecha_activacion").isNotNull()).alias("activated")
    )
    return out.withColumn("activation_rate", F.try_divide(F.col("activated").cast("double"), F.col("issued").cast("double")))


def conversion_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical card activation rate by month of issue."""
    phys = Run(spark, data_dir).physical_cards().where(F.col("fecha_emision").isNotNull())
    out = phys.groupBy(month_start(F.col("fecha_emision")).alias("issue_month")).agg(
        F.count(F.lit(1)).alias("issued"), _count_if(F.col("fecha_activacion").isNotNull()).alias("activated")
    )
    return out.withColumn("activation_rate", F.col("activated") / F.col("issued"))


def cohort_period_events(spark: SparkSession, data_dir: str, pre: int = 60, post: int = 60) -> DataFrame:
    """Members' transactions tagged pre or post the index date."""
    run = Run(spark, data_dir)
    return cohorts.tag_periods(run.cohort(), run.transactions, pre, post)


def member_panel(run: Run) -> DataFrame:
    """Dense member x period panel of a run's cohort."""
    cohort = run.cohort()
    return cohorts.period_panel(cohort, cohorts.tag_periods(cohort, run.transactions))


def cohort_period_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense member x period panel of activity."""
    return member_panel(Run(spark, data_dir))


def cohort_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and period: members, means and medians, rounded half to even."""
    panel = _materialized(member_panel(Run(spark, data_dir)))
    r = lambda c: F.bround(c, 2)
    keys = ["cohort_group", "period"]
    # Counts have few distinct values (in-memory median); amounts take the distributed exact median.
    counts = panel.groupBy(*keys).agg(
        F.count_distinct("cliente_id").alias("customers"),
        F.avg("tx_count").alias("mean_tx"),
        F.median("tx_count").alias("median_tx"),
        F.avg("total_amount").alias("mean_amount"),
        F.avg("active_days").alias("mean_active_days"),
        F.median("active_days").alias("median_active_days"),
    )
    amount = stats.exact_quantiles(panel, "total_amount", [0.5], keys, names=["median_amount"])
    out = counts.join(amount, keys, "left")
    return out.select(
        *keys, "customers", r(F.col("mean_tx")).alias("mean_tx"), r(F.col("median_tx")).alias("median_tx"),
        r(F.col("mean_amount")).alias("mean_amount"), r(F.col("median_amount")).alias("median_amount"),
        r(F.col("mean_active_days")).alias("mean_active_days"), r(F.col("median_active_days")).alias("median_active_days"),
    )


def monthly_transaction_coverage(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Transactions and distinct customers per month of one year."""
    # A range on the timestamp (rather than year(fecha)) reaches the Parquet scan as a pushed filter.
    start, end = f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"
    fecha = F.col("fecha")
    tx = Run(spark, data_dir).transactions.where((fecha >= F.lit(start).cast("timestamp")) & (fecha < F.lit(end).cast("timestamp")))
    return tx.groupBy(month_start(F.col("fecha")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("cliente_id").alias("customers")
    )


def pilot_impact_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline result: per group, mean activity per member before and after, and the change."""
    panel = member_panel(Run(spark, data_dir))
    aggs = [F.count_distinct("cliente_id").alias("members")]
    for m in METRICS:
        aggs += [
            F.avg(F.when(F.col("period") == cohorts.PRE, F.col(m))).alias(f"_pre_{m}"),
            F.avg(F.when(F.col("period") == cohorts.POST, F.col(m))).alias(f"_post_{m}"),
        ]
    wide = panel.groupBy("cohort_group").agg(*aggs)
    cols = ["cohort_group", "members"]
    for m in METRICS:
        cols += [
            F.bround(F.col(f"_pre_{m}"), 2).alias(f"pre_{m}"),
            F.bround(F.col(f"_post_{m}"), 2).alias(f"post_{m}"),
            F.bround(F.col(f"_post_{m}") - F.col(f"_pre_{m}"), 2).alias(f"change_{m}"),
        ]
    return wide.select(*cols)
