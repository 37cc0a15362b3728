"""Analyses of the enriched rows: co-disruption graph and a delay model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.operators.components import component_labels
from transitwx.plans.enrichment import enriched_statuses
from transitwx.session import checkpoint_root

MIN_SHARED_TIMES = 5
SPLIT_AT = 1546300800  # 2019-01-01 00:00:00 UTC: train before, score from here on


def co_disruption_edges(rows: DataFrame, min_times: int = MIN_SHARED_TIMES) -> DataFrame:
    """Pairs of different lines disrupted at the same feed time in at least ``min_times`` times.

    Each time's disrupted lines form one sorted set (at most one entry per
    line, so its size is bounded by the number of line names). Times are
    first counted per distinct set, and pairs are generated only from those
    distinct sets, weighted by their counts.
    """
    disrupted = (
        rows.where(F.col("line").isNotNull() & F.col("timestamp_unix_mta").isNotNull() & flags.is_disrupted("status"))
        .select("timestamp_unix_mta", "line")
        .distinct()
    )
    sets = disrupted.groupBy("timestamp_unix_mta").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    combos = sets.where(F.size("lines") >= 2).groupBy("lines").agg(F.count(F.lit(1)).alias("times"))
    pairs = combos.select(
        F.explode(
            F.flatten(
                F.transform(
                    "lines",
                    lambda a, i: F.transform(F.slice("lines", i + 2, F.size("lines")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p"),
        "times",
    )
    return (
        pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") >= min_times)
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label of each node: the least name in its component, or its own if it has no edge."""
    labels = component_labels(edges).withColumnRenamed("label", "_label")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("_label", "node").alias("label"))


def co_disruption_components(spark: SparkSession, data_dir: str, min_times: int = MIN_SHARED_TIMES) -> DataFrame:
    """Lines often disrupted together, grouped into connected components."""
    rows = enriched_statuses(spark, data_dir)
    nodes = rows.where(F.col("line").isNotNull() & F.col("timestamp_unix_mta").isNotNull()).select(F.col("line").alias("node")).distinct()
    labels = connected_components(nodes, co_disruption_edges(rows, min_times))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("line"), F.col("label").alias("component"), "component_size")


MODEL_FEATURES = ["raining", "precip_proba_scaled", "precip_inten_scaled", "humidity_scaled", "temperature"]


# Regularisation tried for the delay model: (strength, L1 share). Ridge
# penalties only; strong ones shrink the line terms towards the common rate.
REGULARISATION_GRID = [(0.01, 0.0), (0.1, 0.0), (0.3, 0.0), (1.0, 0.0), (10.0, 0.0), (100.0, 0.0)]
HOLDOUT_SHARE = 0.2


def delay_model(train: DataFrame, reg: float = 0.001, l1: float = 0.0):
    """A fitted pipeline: line one-hot, imputed weather measures, logistic regression on ``delay``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    numeric = [f"_f_{c}" for c in MODEL_FEATURES]
    stages = [
        StringIndexer(inputCol="_line", outputCol="_line_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_line_idx"], outputCols=["_line_vec"], handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=[f"{c}_i" for c in numeric], strategy="mean"),
        VectorAssembler(inputCols=["_line_vec", *[f"{c}_i" for c in numeric]], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=reg, elasticNetParam=l1, maxIter=1000, standardization=True
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def log_loss(rows: DataFrame, probability) -> float:
    """Mean log loss of ``probability`` against the ``_label`` column (one scalar)."""
    p = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("_label") * F.log(p) + (1 - F.col("_label")) * F.log(1 - p))
    return rows.agg(F.avg(loss).alias("l")).first()["l"]


def common_rate(train: DataFrame) -> Column:
    """The share of delayed rows; a half without rows."""
    return F.lit(train.agg(F.coalesce(F.avg("_label"), F.lit(0.5)).alias("rate")).first()["rate"])


def choose_regularisation(train: DataFrame, grid=REGULARISATION_GRID, holdout: float = HOLDOUT_SHARE) -> tuple[float, float] | None:
    """The grid entry with the lowest log loss on the latest ``holdout`` share of the training rows.

    The split follows time, as the scoring does: fit on the earlier rows,
    judge on the later ones. The cut point is one scalar quantile. The result
    is None if no model beats the common rate of delays, or if all rows have
    one time, so that none is earlier.
    """
    cut = train.agg(F.percentile_approx("timestamp_unix_mta", 1 - holdout, 10000).alias("c")).first()["c"]
    early = train.where(F.col("timestamp_unix_mta") < cut)
    late = train.where(F.col("timestamp_unix_mta") >= cut)
    if early.isEmpty():
        return None
    losses = {entry: log_loss(late, score_expression(delay_model(early, *entry))) for entry in grid}
    best = min(losses, key=losses.get)
    return best if losses[best] < log_loss(late, common_rate(early)) else None


def _model_frame(rows: DataFrame) -> DataFrame:
    return rows.select(
        "line",
        "timestamp_unix_mta",
        "delay",
        F.coalesce(F.col("line"), F.lit("")).alias("_line"),
        F.col("delay").cast("double").alias("_label"),
        *[F.col(c).cast("double").alias(f"_f_{c}") for c in MODEL_FEATURES],
    )


def score_expression(model) -> F.Column:
    """The fitted pipeline's delay probability as a native expression.

    Reads the string index, the imputed means and the logistic coefficients
    out of the fitted stages and writes the margin as built-in arithmetic, so
    scoring runs in generated code and no model object ships with the tasks.
    """
    indexer, _, imputer, _, lr = model.stages
    labels = list(indexer.labels)
    coef = [float(x) for x in lr.coefficients.toArray()]
    means = imputer.surrogateDF.first().asDict()
    line_weight = F.try_element_at(
        F.create_map(*[x for i, label in enumerate(labels) for x in (F.lit(label), F.lit(coef[i]))]), F.col("_line")
    )
    margin = F.lit(float(lr.intercept)) + F.coalesce(line_weight, F.lit(0.0))
    # The line block is as wide as the encoder made it; the measures follow it.
    offset = len(coef) - len(MODEL_FEATURES)
    for k, c in enumerate(MODEL_FEATURES):
        value = F.coalesce(F.col(f"_f_{c}"), F.lit(float(means[f"_f_{c}"])))
        margin = margin + F.lit(coef[offset + k]) * value
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def delay_from_weather_model(spark: SparkSession, data_dir: str, split_at: int = SPLIT_AT) -> DataFrame:
    """Delay probability per scored row, learned from rows before ``split_at`` that matched weather."""
    rows = _model_frame(enriched_statuses(spark, data_dir).where(F.col("timestamp_unix_weather").isNotNull()))
    checkpoint_root(spark)
    # Training passes over the rows several times; a checkpoint computes them once.
    train = rows.where(F.col("timestamp_unix_mta") < split_at).checkpoint()
    scored = rows.where(~(F.col("timestamp_unix_mta") < split_at) | F.col("timestamp_unix_mta").isNull())
    chosen = choose_regularisation(train)
    p = score_expression(delay_model(train, *chosen)) if chosen else common_rate(train)
    eps = 1e-9
    return scored.select(
        "line", "timestamp_unix_mta", "delay", F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps)).alias("probability")
    )
