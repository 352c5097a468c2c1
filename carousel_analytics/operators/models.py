"""Model fitting on the feature table and the event tables, with Spark ML.

The tap model is an unpenalised logistic regression of the tap label on the four history
measures.  It trains on the compact feature rows with their multiplicity as the instance
weight, which gives the same likelihood as the expanded rows without materialising the
fan-out.  Scoring is a plain column expression, so it stays in generated code.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carousel_analytics.functions.columns import flatten_event_data
from carousel_analytics.operators.history import keys_present

TAP_MODEL_INPUTS = ["q_prints_past", "q_taps_past", "q_pays_past", "sum_pays_past"]


def fit_tap_model(compact: DataFrame, max_iter: int = 500, tol: float = 1e-12) -> dict[str, float]:
    """Maximum-likelihood logistic coefficients: ``intercept`` and one per measure.

    ``compact`` holds feature rows with a ``weight`` column (the row's multiplicity).  Rows with equal
    measures and label are added up first, as every step of the fit reads all rows again.
    """
    compact = compact.groupBy(*TAP_MODEL_INPUTS, "bol_tap_same_day").agg(F.sum("weight").alias("weight"))
    data = VectorAssembler(inputCols=TAP_MODEL_INPUTS, outputCol="x").transform(
        compact.select(
            *[F.col(c).cast("double").alias(c) for c in TAP_MODEL_INPUTS],
            F.col("bol_tap_same_day").cast("double").alias("y"),
            F.col("weight").cast("double").alias("weight"),
        )
    )
    model = LogisticRegression(
        featuresCol="x",
        labelCol="y",
        weightCol="weight",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    ).fit(data)
    coefs = {"intercept": float(model.intercept)}
    coefs.update({c: float(v) for c, v in zip(TAP_MODEL_INPUTS, model.coefficients.toArray())})
    return coefs


def coefficient_table(spark: SparkSession, coefs: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(coefs.items()), "term string, coefficient double")


def tap_log_odds(coefs: dict[str, float]) -> F.Column:
    """The model's log odds of a tap as a column expression over the measure columns."""
    z = F.lit(coefs["intercept"])
    for c in TAP_MODEL_INPUTS:
        z = z + F.lit(coefs[c]) * F.col(c).cast("double")
    return z


def tap_probability(coefs: dict[str, float]) -> F.Column:
    """The model's tap probability as a column expression over the measure columns."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-tap_log_odds(coefs)))


def evaluate_scores(scored: DataFrame, label: str = "bol_tap_same_day", score: str = "p_tap",
                    weight: str | None = None) -> DataFrame:
    """Rows, positives, ROC AUC (ties count one half), log loss and base rate.

    The AUC comes from Spark ML's exact binary metrics (``numBins=0``): scores are grouped,
    sorted in parallel and accumulated per partition, so no single task sees all rows.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = scored.select(
        F.col(label).cast("double").alias("y"), F.col(score).cast("double").alias("p"), w.alias("w")
    )
    eps = 1e-15
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    totals = data.agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("y")).alias("pos"),
        F.sum(F.col("w") * loss).alias("loss"),
    ).first()
    n, pos = float(totals["n"] or 0.0), float(totals["pos"] or 0.0)
    auc = None
    if 0 < pos < n:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="p", labelCol="y", weightCol="w", metricName="areaUnderROC", numBins=0
        ).evaluate(data)
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(int(round(n)), int(round(pos)), auc, (totals["loss"] / n) if n else None, (pos / n) if n else None)],
        "n_rows bigint, n_positive bigint, auc double, log_loss double, base_rate double",
    )


# ---------------------------------------------------------------------------------------
# Position-based tap model


def examination_cells(prints: DataFrame, taps: DataFrame, positions: range = range(6)) -> DataFrame:
    """``position, value_prop, n, tapped``: prints per slot and offer, and those with a
    same-day tap of the same user, offer and slot.  This contingency table is all the
    position-based model needs."""
    keys = ["user_id", "value_prop", "position", "day"]
    p = (
        flatten_event_data(prints)
        .where(keys_present(["day", "value_prop", "position"]))
        .where(F.col("position").isin(*positions))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("m"))
    )
    t = (
        flatten_event_data(taps)
        .where(keys_present(keys))
        .select(*keys)
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    return (
        p.join(t, keys, "left")
        .groupBy("position", "value_prop")
        .agg(
            F.sum("m").cast("long").alias("n"),
            F.sum(F.when(F.col("_hit").isNotNull(), F.col("m")).otherwise(0)).cast("long").alias("tapped"),
        )
    )


def _offer_values(theta: np.ndarray, shown: np.ndarray, tapped: np.ndarray) -> np.ndarray:
    """The likeliest value of each offer (a row of counts per slot) for given slot values, by
    bisection; 0 for offers never tapped."""
    taps, missed = tapped.sum(axis=1), shown - tapped
    low, high = np.zeros(len(taps)), np.ones(len(taps))
    for _ in range(60):
        middle = (low + high) / 2
        p = np.outer(middle, theta)
        too_low = taps > (missed * p / np.maximum(1 - p, 1e-300)).sum(axis=1)
        low, high = np.where(too_low, middle, low), np.where(too_low, high, middle)
    return np.where(taps > 0, high, 0.0)


def _fit_terms(theta: np.ndarray, shown: np.ndarray, tapped: np.ndarray) -> np.ndarray:
    """Log-likelihood of some offers at their likeliest values, with its slope and curvature in the
    logarithms of the slot values, as one flat array."""
    tried = tapped.sum(axis=1) > 0
    shown, tapped = shown[tried], tapped[tried]
    alpha, missed = _offer_values(theta, shown, tapped), shown - tapped
    p = np.clip(np.outer(alpha, theta), 1e-300, None)
    rest = np.maximum(1 - p, 1e-300)
    likelihood = (tapped * np.log(p) + missed * np.log(rest)).sum()
    slope = (tapped - missed * p / rest).sum(axis=0)
    weight = missed * p / rest**2
    free = weight[(alpha < 1) & (weight.sum(axis=1) > 0)]  # offers whose value gives way
    curvature = (free / free.sum(axis=1, keepdims=True)).T @ free - np.diag(weight.sum(axis=0))
    return np.concatenate([[likelihood], slope, curvature.ravel()])


def fit_position_bias(cells: DataFrame, max_steps: int = 100, tol: float = 1e-9) -> DataFrame:
    """Maximum-likelihood values of ``P(tap) = slot value * offer value`` from the cells
    ``position, value_prop, n, tapped``: ``kind`` (``position`` or ``offer``), ``name``, ``value``.

    The first slot's value is 1 and all others lie between 0 and 1.  A slot or an offer that was
    never tapped has the value 0, where its likelihood is highest.  For given slot values each offer
    is solved on its own, in Spark; only the few slot values are improved on the driver, by Newton
    steps on a concave function.  Raises if they have not settled after ``max_steps``.
    """
    spark = cells.sparkSession
    slots = [(r.position, r.tapped) for r in cells.groupBy("position").agg(F.sum("tapped").alias("tapped")).orderBy("position").collect()]
    if not slots:
        return spark.createDataFrame([], "kind string, name string, value double")

    def per_slot(count: str):
        return F.array(*[F.sum(F.when(F.col("position") == s, F.col(count)).otherwise(0)).cast("double") for s, _ in slots])

    offers = cells.groupBy("value_prop").agg(per_slot("n").alias("shown"), per_slot("tapped").alias("tapped")).checkpoint()

    def terms(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches):
            for b in batches:
                if len(b):
                    values = _fit_terms(theta, np.stack(b["shown"]), np.stack(b["tapped"]))
                    yield pd.DataFrame({"i": np.arange(len(values)), "x": values})

        rows = offers.mapInPandas(sums, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()
        x = np.array([r.x for r in rows])
        return x[0], x[1 : len(theta) + 1], x[len(theta) + 1 :].reshape(len(theta), -1)

    theta = np.array([1.0 if i == 0 else 0.5 * (tapped > 0) for i, (_, tapped) in enumerate(slots)])
    open_slots = np.flatnonzero((theta > 0) & (np.arange(len(theta)) > 0))
    settled = not len(open_slots)
    if not settled:
        likelihood, slope, curvature = terms(theta)
    for _ in range(max_steps):
        if settled:
            break
        inner = [i for i in open_slots if theta[i] < 1 or slope[i] < 0]
        step = np.zeros(len(theta))
        if inner:
            step[inner] = np.linalg.lstsq(-curvature[np.ix_(inner, inner)], slope[inner], rcond=None)[0]
        size = 1.0
        while True:
            new = np.minimum(theta * np.exp(np.clip(size * step, -2, 2)), 1.0)
            settled = np.abs(new - theta).max() <= tol * theta[theta > 0].min()
            if settled:
                break
            after = terms(new)
            if after[0] >= likelihood:
                theta, (likelihood, slope, curvature) = new, after
                break
            size /= 2
    if not settled:
        raise RuntimeError(f"the slot values have not settled after {max_steps} steps")

    def offer_rows(batches):
        for b in batches:
            if len(b):
                values = _offer_values(theta, np.stack(b["shown"]), np.stack(b["tapped"]))
                yield pd.DataFrame({"kind": "offer", "name": b["value_prop"], "value": values})

    schema = "kind string, name string, value double"
    rows = [("position", str(s), float(v)) for (s, _), v in zip(slots, theta)]
    return spark.createDataFrame(rows, schema).union(offers.mapInPandas(offer_rows, schema))


def position_bias(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """One row per parameter of the position-based tap model (see ``fit_position_bias``)."""
    return fit_position_bias(examination_cells(prints, taps))


def position_bias_loglik_gradient(cells, theta: dict, alpha: dict) -> float:
    """Largest absolute gradient of the log-likelihood over interior parameters (for
    checking a fit)."""
    worst = 0.0
    g_theta = {k: 0.0 for k in theta}
    g_alpha = {k: 0.0 for k in alpha}
    for s, o, cnt, hit in cells:
        pr = theta[s] * alpha[o]
        d = hit / pr - (cnt - hit) / (1 - pr) if 0 < pr < 1 else 0.0
        g_theta[s] += d * alpha[o]
        g_alpha[o] += d * theta[s]
    for k, g in g_theta.items():
        if k != 0 and 1e-9 < theta[k] < 1 - 1e-9:
            worst = max(worst, abs(g))
    for k, g in g_alpha.items():
        if 1e-9 < alpha[k] < 1 - 1e-9:
            worst = max(worst, abs(g))
    return worst if not math.isnan(worst) else float("inf")


# ---------------------------------------------------------------------------------------
# Offer affinity and user segments


def _dense_ids(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """A dense 0-based integer id per distinct value of ``col``.

    Values are numbered in sorted order (a distributed range sort, then ``zipWithIndex``),
    so the numbering does not depend on shuffle order, and the mapping is checkpointed, so
    every use of it within the job sees the same ids even if tasks are re-run.
    """
    ordered = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    indexed = ordered.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1])))
    mapping = indexed.toDF(f"{col} {df.schema[col].dataType.simpleString()}, {id_col} int")
    return mapping.checkpoint(eager=True)


def offer_affinity(
    taps: DataFrame, prints: DataFrame, rank: int = 8, top_k: int = 3, seed: int = 7, alpha: float = 1.0
) -> DataFrame:
    """Per user, the ``top_k`` offers they were shown but never tapped, ranked by an
    implicit-feedback ALS model of tap counts: ``user_id, rank, value_prop, score``.

    Users who never tapped have no factors of their own and are ranked by the average user's."""
    keys = ["user_id", "value_prop"]
    counts = (
        flatten_event_data(taps).where(keys_present(keys)).groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("float").alias("taps"))
    )
    users = _dense_ids(counts, "user_id", "u")
    offers = _dense_ids(counts, "value_prop", "o")
    ratings = counts.join(users, "user_id").join(offers, "value_prop")
    model = ALS(
        rank=rank, implicitPrefs=True, alpha=alpha, userCol="u", itemCol="o", ratingCol="taps",
        seed=seed, coldStartStrategy="drop", nonnegative=True,
    ).fit(ratings)
    shown = flatten_event_data(prints).where(keys_present(keys)).select(*keys).distinct()
    untapped = shown.join(counts.select(*keys), keys, "left_anti").join(offers, "value_prop")
    scored = model.transform(untapped.join(users, "user_id").select(*keys, "u", "o")).where("prediction IS NOT NULL")
    average = model.userFactors.agg(*[F.avg(F.col("features")[i]) for i in range(rank)]).first()
    likes = sum((F.col("features")[i] * F.lit(a) for i, a in enumerate(average)), F.lit(0.0))
    typical = model.itemFactors.select(F.col("id").alias("o"), likes.cast("float").alias("prediction"))
    unknown = untapped.join(users, "user_id", "left_anti").join(typical, "o")
    scored = scored.select(*keys, "prediction").union(unknown.select(*keys, "prediction"))
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("value_prop"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_k)
        .select("user_id", "rank", "value_prop", F.col("prediction").cast("double").alias("score"))
    )


def user_activity(prints: DataFrame, taps: DataFrame, pays: DataFrame) -> DataFrame:
    """Per user: prints, taps, pays, paid amount and offers seen."""
    p = flatten_event_data(prints).where(F.col("user_id").isNotNull())
    t = flatten_event_data(taps).where(F.col("user_id").isNotNull())
    y = pays.where(F.col("user_id").isNotNull())
    a = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_prints"), F.count_distinct("value_prop").alias("n_offers")
    )
    b = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_taps"))
    c = y.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_pays"), F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("pay_total")
    )
    return (
        a.join(b, "user_id", "full").join(c, "user_id", "full")
        .na.fill(0, ["n_prints", "n_offers", "n_taps", "n_pays"])
        .na.fill(0.0, ["pay_total"])
    )


def user_segments(prints: DataFrame, taps: DataFrame, pays: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behaviour segments by k-means on log-scaled, standardised activity per user."""
    act = user_activity(prints, taps, pays)
    logs = [F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in ["n_prints", "n_taps", "n_pays", "n_offers"]]
    signed_pay = F.signum("pay_total") * F.log1p(F.abs("pay_total"))
    rate = F.when(F.col("n_prints") > 0, F.col("n_taps") / F.col("n_prints")).otherwise(0.0)
    feats = act.select("*", *logs, signed_pay.alias("l_pay"), rate.alias("tap_rate"))
    cols = ["l_n_prints", "l_n_taps", "l_n_pays", "l_n_offers", "l_pay", "tap_rate"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="x", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "user_id", F.col("segment").cast("int").alias("segment"),
        "n_prints", "n_taps", "n_pays", "pay_total", "n_offers",
    )
