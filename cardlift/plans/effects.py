"""Effect of the pilot: changes in activity of the treated cohort measured against the control cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.operators import cohorts, model
from cardlift.operators import features as feat
from cardlift.operators.range_join import range_join
from cardlift.plans.context import Run
from cardlift.plans.evaluation import METRICS, member_panel
from cardlift.session import ensure_checkpoint_dir


def _group(name: str) -> Column:
    return F.col("cohort_group") == name


def _member_changes(run: Run) -> DataFrame:
    """Per member: earlier transaction count, and post minus pre value of each metric under its name."""
    is_pre = F.col("period") == cohorts.PRE
    return member_panel(run).groupBy("cliente_id", "cohort_group").agg(
        F.sum(F.when(is_pre, F.col("tx_count"))).alias("earlier_tx"),
        *[F.sum(F.when(is_pre, -F.col(m)).otherwise(F.col(m))).cast("double").alias(m) for m in METRICS],
    )


def _row_per_metric(totals: DataFrame, columns) -> DataFrame:
    """Turn one row of totals into a row per metric; ``columns(metric)`` lists its columns."""
    rows = [F.struct(F.lit(m).alias("metric"), *columns(m)) for m in METRICS]
    return totals.select(F.explode(F.array(*rows)).alias("_m")).select("_m.*")


def cohort_difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the treated group's mean change minus the control group's, with its standard error.

    Inactive members count with a change of 0. An empty group has no mean, and a group of
    one member no standard error.
    """
    treated, control = _group(cohorts.TREATED), _group(cohorts.CONTROL)
    aggs = [F.count_if(treated).alias("treated_members"), F.count_if(control).alias("control_members")]
    for m in METRICS:
        for name, group in (("treated", treated), ("control", control)):
            change = F.when(group, F.col(m))
            aggs += [F.avg(change).alias(f"{name}_{m}"), F.var_samp(change).alias(f"{name}_var_{m}")]

    def columns(m: str) -> list[Column]:
        error = F.sqrt(F.col(f"treated_var_{m}") / F.col("treated_members") + F.col(f"control_var_{m}") / F.col("control_members"))
        enough = (F.col("treated_members") > 1) & (F.col("control_members") > 1)
        return [
            F.col("treated_members"), F.col("control_members"),
            F.col(f"treated_{m}").alias("treated_change"), F.col(f"control_{m}").alias("control_change"),
            (F.col(f"treated_{m}") - F.col(f"control_{m}")).alias("did"), F.when(enough, error).alias("std_error"),
        ]

    return _row_per_metric(_member_changes(Run(spark, data_dir)).agg(*aggs), columns)


def activity_matched_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the treated change against control members with the same earlier transaction count.

    Each count of earlier transactions is a stratum. Strata with members of both groups are
    matched; there the control change is weighted by the treated members.
    """
    is_treated, is_control = _group(cohorts.TREATED), _group(cohorts.CONTROL)
    strata = _member_changes(Run(spark, data_dir)).groupBy("earlier_tx").agg(
        F.count_if(is_treated).alias("treated"),
        F.count_if(is_control).alias("control"),
        *[F.sum(F.when(is_treated, F.col(m))).alias(f"treated_{m}") for m in METRICS],
        *[F.avg(F.when(is_control, F.col(m))).alias(f"control_{m}") for m in METRICS],
    )
    matched = (F.col("treated") > 0) & (F.col("control") > 0)

    def members(condition: Column, group: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(group))), F.lit(0))

    totals = strata.agg(
        members(matched, "treated").alias("matched_treated"),
        members(~matched, "treated").alias("unmatched_treated"),
        members(matched, "control").alias("matched_control"),
        *[F.sum(F.when(matched, F.col(f"treated_{m}"))).alias(f"treated_{m}") for m in METRICS],
        *[F.sum(F.when(matched, F.col(f"control_{m}") * F.col("treated"))).alias(f"control_{m}") for m in METRICS],
    )

    def columns(m: str) -> list[Column]:
        treated, control = (F.try_divide(F.col(f"{group}_{m}"), F.col("matched_treated")) for group in ("treated", "control"))
        return [
            F.col("matched_treated"), F.col("unmatched_treated"), F.col("matched_control"),
            treated.alias("treated_change"), control.alias("control_change"), (treated - control).alias("effect"),
        ]

    return _row_per_metric(totals, columns)


def cohort_weekly_event_study(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Transactions and absolute volume per member for each week around the index date, by cohort group.

    Week 0 starts at the index date. Every group has all ``2 * weeks`` weeks, and its
    inactive members count.
    """
    run = Run(spark, data_dir)
    cohort = run.cohort()
    tx = run.transactions.select("cliente_id", "fecha", "monto")
    events = range_join(cohort, tx, "cliente_id", "index_date", "fecha", -7 * weeks, 7 * weeks)
    weekly = events.groupBy("cohort_group", F.floor(F.col("day_offset") / 7).cast("int").alias("week")).agg(
        F.count(F.lit(1)).alias("_events"), F.sum(F.abs("monto")).cast("double").alias("_amount")
    )
    sizes = cohort.groupBy("cohort_group").agg(F.count(F.lit(1)).alias("members"))
    grid = sizes.withColumn("week", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks - 1))))
    per_member = lambda total: F.coalesce(F.col(total), F.lit(0)).cast("double") / F.col("members")
    return grid.join(weekly, ["cohort_group", "week"], "left").select(
        "cohort_group", "week", "members",
        per_member("_events").alias("mean_tx_count"), per_member("_amount").alias("mean_total_amount"),
    )


def pilot_change_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in events per member from the pre to the post period, for each transaction type and group."""
    run = Run(spark, data_dir)
    cohort = run.cohort()
    events = cohorts.tag_periods(cohort, run.transactions, keep=("tipo_transaccion",))
    members = {r[0]: r[1] for r in cohort.groupBy("cohort_group").count().collect()}  # two rows at most
    step = F.when(F.col("period") == cohorts.PRE, F.lit(-1)).otherwise(F.lit(1))

    def change(group: str) -> Column:
        total = F.sum(F.when(F.col("cohort_group") == group, step).otherwise(F.lit(0)))
        return total.cast("double") / F.lit(members.get(group)).cast("double")

    changes = events.groupBy("tipo_transaccion").agg(
        change(cohorts.TREATED).alias("treated_change"), change(cohorts.CONTROL).alias("control_change")
    )
    return changes.withColumn("difference", F.col("treated_change") - F.col("control_change"))


def _weighted_members(run: Run) -> DataFrame | None:
    """Cohort members with an index date: features at that date, changes of each metric, and weight.

    Treated members weigh 1, control members p / (1 - p) for their predicted probability p
    of being treated. Without members of both groups there is nothing to predict: None.
    """
    ensure_checkpoint_dir(run.spark)
    members = run.cohort().where("index_date IS NOT NULL").select("cliente_id", "cohort_group", F.col("index_date").alias("reference_date"))
    activity = feat.transaction_features(members, run.transactions, ["cliente_id"])
    known = feat.add_customer_features(activity, run.customers).withColumn("target", _group(cohorts.TREATED).cast("int")).checkpoint()
    if known.agg(F.count_distinct("target")).first()[0] < 2:
        return None
    scored = model.predict(model.fit_propensity(known).pipeline, known, out="p")
    weight = F.when(F.col("target") == 1, 1.0).otherwise(F.col("p") / (1 - F.col("p")))
    changes = _member_changes(run).select("cliente_id", *[F.col(m).alias(f"change_{m}") for m in METRICS])
    return scored.withColumn("weight", weight).join(changes, "cliente_id").checkpoint()


def weighted_pilot_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the treated change against a control group weighted to resemble the treated in all model inputs.

    ``effective_controls`` is the number of equally weighted members that would be as
    informative as the weighted control group; a small one means that few members carry it.
    """
    run = Run(spark, data_dir)
    members = _weighted_members(run)
    treated, control, w = F.col("target") == 1, F.col("target") == 0, F.col("weight")
    if members is None:
        counts = run.cohort().where("index_date IS NOT NULL").agg(F.count_if(_group(cohorts.TREATED)).alias("treated_members"), F.count_if(_group(cohorts.CONTROL)).alias("control_members"))
        names = ["effective_controls", "treated_change", "control_change", "effect", "std_error"]
        return _row_per_metric(counts, lambda m: [F.col("treated_members"), F.col("control_members"), *[F.lit(None).cast("double").alias(n) for n in names]])
    means = members.agg(
        F.count_if(treated).alias("treated_members"), F.count_if(control).alias("control_members"),
        F.sum(F.when(control, w)).alias("sum_w"), F.sum(F.when(control, w * w)).alias("sum_w2"),
        *[F.avg(F.when(treated, F.col(f"change_{m}"))).alias(f"treated_{m}") for m in METRICS],
        *[(F.sum(F.when(control, w * F.col(f"change_{m}"))) / F.sum(F.when(control, w))).alias(f"control_{m}") for m in METRICS],
    ).first().asDict()
    spread = [F.when(control, w * w).otherwise(F.lit(1.0)) * (F.col(f"change_{m}") - F.when(control, F.lit(means[f"control_{m}"])).otherwise(F.lit(means[f"treated_{m}"]))) ** 2 for m in METRICS]
    sums = members.agg(*[F.sum(F.when(group, s)).alias(f"{name}_{m}") for m, s in zip(METRICS, spread) for name, group in (("a", treated), ("b", control))])

    def columns(m: str) -> list[Column]:
        error = F.sqrt(F.col(f"a_{m}") / F.lit(float(means["treated_members"]) ** 2) + F.col(f"b_{m}") / F.lit(means["sum_w"] ** 2))
        return [
            F.lit(means["treated_members"]).alias("treated_members"), F.lit(means["control_members"]).alias("control_members"),
            F.lit(means["sum_w"] ** 2 / means["sum_w2"]).alias("effective_controls"),
            F.lit(means[f"treated_{m}"]).alias("treated_change"), F.lit(means[f"control_{m}"]).alias("control_change"),
            F.lit(means[f"treated_{m}"] - means[f"control_{m}"]).alias("effect"), error.alias("std_error"),
        ]

    return _row_per_metric(sums, columns)


def pilot_weighting_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised difference of treated and control in each model input, before and after weighting.

    A category counts as one input per level. Differences are in units of the pooled
    standard deviation before weighting; missing values are left out, and an input that
    does not vary has a difference of 0. Without members of both groups there are no rows.
    """
    members = _weighted_members(Run(spark, data_dir))
    if members is None:
        return spark.createDataFrame([], "input string, treated_mean double, control_mean double, weighted_control_mean double, difference double, weighted_difference double")
    levels = {f: [r[0] for r in members.select(f).where(F.col(f).isNotNull()).distinct().orderBy(f).collect()] for f in feat.CATEGORICAL_FEATURES}  # a category's few levels
    inputs = [(f, F.col(f).cast("double")) for f in feat.NUMERIC_FEATURES]
    inputs += [(f"{f}_{v}", F.coalesce(F.col(f) == v, F.lit(False)).cast("double")) for f, values in levels.items() for v in values]
    entries = [F.struct(F.lit(name).alias("input"), value.alias("value")) for name, value in inputs]
    long = members.select("target", "weight", F.explode(F.array(*entries)).alias("_e")).select("target", "weight", "_e.*").where("value IS NOT NULL")
    treated, control = F.when(F.col("target") == 1, F.col("value")), F.when(F.col("target") == 0, F.col("value"))
    found = long.groupBy("input").agg(
        F.avg(treated).alias("treated_mean"), F.avg(control).alias("control_mean"),
        F.try_divide(F.sum(control * F.col("weight")), F.sum(F.when(F.col("target") == 0, F.col("weight")))).alias("weighted_control_mean"),
        F.sqrt((F.var_samp(treated) + F.var_samp(control)) / 2).alias("_scale"),
    )

    def difference(other: str) -> Column:
        return F.when(F.col("_scale") == 0, 0.0).otherwise((F.col("treated_mean") - F.col(other)) / F.col("_scale"))

    return found.select(
        "input", "treated_mean", "control_mean", "weighted_control_mean",
        difference("control_mean").alias("difference"), difference("weighted_control_mean").alias("weighted_difference"),
    )
