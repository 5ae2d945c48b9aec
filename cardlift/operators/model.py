"""Activation propensity model: fitted preprocessing and logistic regression in Spark ML.

Preprocessing is fitted on training rows only:
- numeric inputs: nulls take the training median (mean of the two middle
  values when even), then (x - mean) / population std (1 when the std is 0);
- categorical inputs: nulls take the most frequent training value (ties to
  the smallest), then one indicator per sorted training level; an unseen
  level gets all zeros.
The model minimises total log-loss plus half the squared weight norm with an
unpenalised intercept, solved to its exact optimum by distributed Newton
steps (see ``logistic``).

The numeric statistics go into a ``SQLTransformer`` as literals, followed by
``StringIndexer``/``OneHotEncoder``, ``VectorAssembler`` and the logistic
stage, so the whole ``PipelineModel`` saves and loads with Spark's writers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cardlift.operators.logistic import PenalizedLogisticRegression
from cardlift.operators.stats import exact_quantiles
from cardlift.session import ensure_checkpoint_dir


@dataclass
class NumericStats:
    feature: str
    fill_value: float | None
    mean: float | None
    std: float | None

    @property
    def scale(self) -> float | None:
        if self.std is None:
            return None
        return self.std if self.std != 0 else 1.0


def fit_numeric_stats(train: DataFrame, features=NUMERIC_FEATURES) -> list[NumericStats]:
    """Median fill, then mean and population std of the filled values.

    The medians of all inputs come from one distributed sort of the
    (feature, value) pairs, so no task holds a whole column of values.
    """
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    long = train.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    found = {r.feature: r.median for r in exact_quantiles(long, "value", [0.5], ["feature"], names=["median"]).collect()}
    medians = {f: found.get(f) for f in features}
    filled = [
        F.coalesce(F.col(f).cast("double"), F.lit(medians[f]).cast("double")) for f in features
    ]
    moments = train.agg(
        *[F.avg(c).alias(f"{f}_mean") for c, f in zip(filled, features)],
        *[F.stddev_pop(c).alias(f"{f}_std") for c, f in zip(filled, features)],
    ).first()
    return [NumericStats(f, medians[f], moments[f"{f}_mean"], moments[f"{f}_std"]) for f in features]


def fit_category_fill(train: DataFrame, features=CATEGORICAL_FEATURES) -> dict[str, str | None]:
    """Most frequent non-null value per categorical input, ties to the smallest."""
    row = train.agg(*[F.mode(F.col(f), True).alias(f) for f in features]).first()
    return {f: row[f] for f in features}


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def preprocessing_sql(numeric: list[NumericStats], fills: dict[str, str | None]) -> str:
    """The fitted imputation and scaling as one SQL projection with literal statistics.

    An input without any training value tells nothing and is 0 for every row.
    """
    cols = []
    for s in numeric:
        scaled = "0.0D" if s.fill_value is None else f"(coalesce(CAST({s.feature} AS DOUBLE), {float(s.fill_value)!r}) - {float(s.mean)!r}) / {float(s.scale)!r}"
        cols.append(f"{scaled} AS {s.feature}__scaled")
    for f, v in fills.items():
        fill = "CAST(NULL AS STRING)" if v is None else _sql_string(v)
        cols.append(f"coalesce({f}, {fill}) AS {f}__filled")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def build_pipeline(numeric: list[NumericStats], fills: dict[str, str | None]) -> Pipeline:
    """Preprocessing stages and the logistic regression, ready to fit on training rows."""
    cats = list(fills)
    stages = [
        SQLTransformer(statement=preprocessing_sql(numeric, fills)),
        StringIndexer(
            inputCols=[f"{c}__filled" for c in cats],
            outputCols=[f"{c}__index" for c in cats],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=[f"{c}__index" for c in cats],
            outputCols=[f"{c}__onehot" for c in cats],
            dropLast=True,
        ),
        VectorAssembler(
            inputCols=[f"{s.feature}__scaled" for s in numeric] + [f"{c}__onehot" for c in cats],
            outputCol="features",
        ),
        PenalizedLogisticRegression(featuresCol="features", labelCol="target", scoreCol="score", l2=1.0),
    ]
    return Pipeline(stages=stages)


@dataclass
class FittedModel:
    pipeline: PipelineModel
    numeric: list[NumericStats]
    fills: dict[str, str | None]


def fit_propensity(train: DataFrame) -> FittedModel:
    """Fit preprocessing and the model on the training rows (label column ``target``)."""
    ensure_checkpoint_dir(train.sparkSession)
    # Several passes follow (statistics, levels, Newton steps): cut the feature lineage once.
    train = train.withColumn("target", F.col("target").cast("double")).checkpoint(eager=True)
    numeric = fit_numeric_stats(train)
    fills = fit_category_fill(train)
    model = build_pipeline(numeric, fills).fit(train)
    return FittedModel(model, numeric, fills)


def category_levels(model: PipelineModel) -> dict[str, list[str]]:
    """Indicator levels per categorical input, in indicator order."""
    indexer = model.stages[1]
    cats = [c.removesuffix("__filled") for c in indexer.getInputCols()]
    return {c: list(labels) for c, labels in zip(cats, indexer.labelsArray)}


def input_names(model: PipelineModel) -> list[str]:
    """Model input names in coefficient order: numeric features, then feature_level indicators."""
    numeric = [c.removesuffix("__scaled") for c in model.stages[3].getInputCols() if c.endswith("__scaled")]
    names = list(numeric)
    for c, levels in category_levels(model).items():
        names += [f"{c}_{lvl}" for lvl in levels]
    return names


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(input name, coefficient) pairs plus ('intercept', b)."""
    lr = model.stages[-1]
    names = input_names(model)
    coefs = lr.getCoefficients()
    if len(names) != len(coefs):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} named inputs")
    return list(zip(names, coefs)) + [("intercept", lr.getIntercept())]


def predict(model: PipelineModel, df: DataFrame, out: str = "priority_score") -> DataFrame:
    """Probability of class 1 for each row, with the input columns."""
    scored = model.transform(df)
    return scored.withColumn(out, F.col("score")).select(*df.columns, out)


def tree_challengers(seed: int = 42) -> dict[str, RandomForestClassifier | GBTClassifier]:
    """Tree models that may take the place of the logistic stage, by name."""
    shared = {"featuresCol": "features", "labelCol": "target", "minInstancesPerNode": 20, "seed": seed}
    return {
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=6, **shared),
        "boosted_trees": GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, **shared),
    }


def fit_trees(train: DataFrame, trees: RandomForestClassifier | GBTClassifier, key: str) -> PipelineModel:
    """The propensity model's preprocessing with a tree model behind it.

    Trees draw their rows at random by position, so rows are first put in a fixed order by
    ``key``: the same rows then give the same trees, however they were partitioned.
    """
    ensure_checkpoint_dir(train.sparkSession)
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = train.withColumn("target", F.col("target").cast("double")).repartition(parts, key).sortWithinPartitions(key, *[c for c in train.columns if c != key]).checkpoint(eager=True)
    stages = build_pipeline(fit_numeric_stats(train), fit_category_fill(train)).getStages()[:-1]
    return Pipeline(stages=[*stages, trees]).fit(train)


def predict_trees(model: PipelineModel, df: DataFrame, out: str = "priority_score") -> DataFrame:
    """Probability of class 1 for each row, with the input columns."""
    return model.transform(df).withColumn(out, vector_to_array("probability")[1]).select(*df.columns, out)
