"""Predict player churn, defined as no activity in the coming week."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.schemas import ACCOUNT_KEYS, USER_KEYS
from playledger.sources.scratch import cached

HORIZON_DAYS = 7
TRAINING_WEEKS = 4
# Weight of the synthetic example added per class to keep the fit well-defined on small datasets.
PRIOR_WEIGHT = 0.5


def build_training_examples(
    players: DataFrame, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return distinct combinations of features and label, with their frequency as ``weight``.

    Each of a bitmap's last ``weeks`` weeks provides one label. Features use only the days before
    that week, which avoids label leakage.
    """
    days_back = F.explode(F.lit([HORIZON_DAYS * week for week in range(1, weeks + 1)]))
    label_week = F.substring("bitmap", F.octet_length("history") + 1, HORIZON_DAYS)
    features = _activity_features(F.col("history"))
    return (
        players.withColumn("days_back", days_back)
        .filter(F.octet_length("bitmap") > F.col("days_back"))
        .withColumn(
            "history", bitmaps.drop_last_days(F.col("bitmap"), F.col("days_back"))
        )
        .withColumns({**features, "label": (~label_week.contains("1")).cast("double")})
        .groupBy(*features, "label")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def train_churn_model(
    players: DataFrame, model_path: str, weeks: int = TRAINING_WEEKS
) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not already exist.

    Each player contributes one labelled example for each of the last ``weeks`` weeks.
    """
    prior_examples = (
        players.sparkSession.range(2, numPartitions=1)
        .select(
            F.col("id").cast("double").alias("label"),
            F.lit(PRIOR_WEIGHT).alias("weight"),
        )
        .withColumns(_activity_features(F.lit("1")))
    )
    examples = (
        build_training_examples(players, weeks)
        .unionByName(prior_examples)
        .hint("rebalance")
    )
    with cached(examples.select(_feature_vector(), "label", "weight")) as training_data:
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40).fit(
            training_data
        ).save(model_path)


def score_churn(players: DataFrame, model_path: str) -> DataFrame:
    """Predict each player's churn ``probability`` for next week using the model at ``model_path``."""
    player_features = players.withColumns(_activity_features(F.col("bitmap"))).select(
        *USER_KEYS, _feature_vector()
    )
    predictions = LogisticRegressionModel.load(model_path).transform(player_features)
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions.select(*USER_KEYS, probability.alias("probability"))


def add_churn_labels(scores: DataFrame, logins: DataFrame) -> DataFrame:
    """Add the observed ``churned`` label, true if the player's account is absent from ``logins``."""
    active_accounts = (
        logins.select(ACCOUNT_KEYS).distinct().withColumn("returned", F.lit(True))
    )
    return scores.join(active_accounts, ACCOUNT_KEYS, "left").select(
        *USER_KEYS, F.col("returned").isNull().alias("churned"), "probability"
    )


def _activity_features(bitmap: Column) -> dict[str, Column]:
    return {
        "days_idle": bitmaps.days_idle(bitmap),
        "tenure": F.octet_length(bitmap),
        "played_last_week": bitmaps.active_days(bitmaps.take_last_days(bitmap, 7)),
        "played_last_month": bitmaps.active_days(bitmaps.take_last_days(bitmap, 28)),
    }


def _feature_vector() -> Column:
    log_features = [F.log1p(name) for name in _activity_features(F.col("bitmap"))]
    return array_to_vector(F.array(*log_features)).alias("features")
