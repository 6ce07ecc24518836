"""A default scorecard: logistic regression on what is known when a loan starts, and how well it ranks later loans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import KEY, as_of_features
from loanlake.operators.ranks import totals_below

LOAN = ("loan_id", KEY, "loan_start_date")


def fit_scorecard(frame: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit ``default`` on the ``features`` of all rows and keep the model at ``path``.

    Rows that lack a feature are left out; nothing is penalised.  Where all
    rows agree, the model predicts just that."""
    rows = frame.dropna(subset=list(features))
    rows = rows.select(F.col("default").cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    LogisticRegression(regParam=0.0, maxIter=500, tol=1e-10).fit(vectors).write().overwrite().save(path)


def default_probability(path: str, features: Sequence[str]) -> Column:
    """What the model kept at ``path`` predicts; its few numbers become literals, so scoring is a projection."""
    model = LogisticRegressionModel.load(path)
    log_odds = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients, features):
        log_odds = log_odds + F.lit(float(weight)) * F.col(feature).cast("double")
    return (1 / (1 + F.exp(-log_odds))).alias("default_probability")


def young_loans(loans: DataFrame, mob: int = 6) -> DataFrame:
    """The distinct loans none of whose rows has reached ``mob`` months on book."""
    known = loans.groupBy("loan_id").agg(
        F.max("mob").alias("oldest"), F.collect_set(F.struct(KEY, "loan_start_date")).alias("terms")
    )
    rows = known.where(F.col("oldest") < mob).select("loan_id", F.explode("terms").alias("t")).select("loan_id", "t.*")
    return rows.dropna()


def score_loans(loans: DataFrame, attrs: DataFrame, fin: DataFrame, age: str, amounts: Sequence[str], path: str) -> DataFrame:
    """``default_probability`` of each loan by the model kept at ``path``; NULL if a feature is missing."""
    scored = loans.join(as_of_features(loans, attrs, [age]), [KEY, "loan_start_date"], "left").join(
        as_of_features(loans, fin, list(amounts)), [KEY, "loan_start_date"], "left"
    )
    return scored.select(*LOAN, default_probability(path, (age, *amounts)))


def rank_power(scored: DataFrame, group: str, score: str, default: str = "default") -> DataFrame:
    """How well ``score`` ranks defaults above other rows, per ``group``: ``scored_rows``, ``defaults``, ``auc`` and ``ks``.

    ``auc`` is the chance that a default row scores higher than another one,
    equal scores counting half; ``ks`` is the largest gap between the shares of
    both that score at most so much.  Both are exact, from counts per distinct
    score, and NULL where all rows of a group agree."""
    bad = F.col(default) == 1
    counts = scored.groupBy(group, score).agg(F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"))
    ranked = totals_below(counts, group, score, ("bad", "good"))
    lower = (F.col("good_below") + F.col("good") / 2) * F.col("bad")
    reached = [F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"{side}_total")) for side in ("bad", "good")]
    defaults, others = F.sum("bad"), F.sum("good")
    return ranked.groupBy(group).agg(
        (defaults + others).alias("scored_rows"),
        defaults.alias("defaults"),
        F.try_divide(F.sum(lower), defaults.cast("double") * others).alias("auc"),
        F.max(F.abs(reached[0] - reached[1])).alias("ks"),
    )


def validate_scorecard(rows: DataFrame, features: Sequence[str], path: str, split: dt.date) -> DataFrame:
    """Fit on rows dated before ``split``, keep the model at ``path``, and rank the loans started since, per start month.

    ``rows`` are labelled rows with features as known at loan start; those that
    lack one are left out."""
    complete = rows.dropna(subset=list(features))
    fit_scorecard(complete.where(F.col("snapshot_date") < F.lit(split)), features, path)
    later = complete.where(F.col("loan_start_date") >= F.lit(split))
    month = F.trunc("loan_start_date", "month").alias("start_month")
    return rank_power(later.select(month, "default", default_probability(path, features)), "start_month", "default_probability")
