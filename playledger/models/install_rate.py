"""Installs per impression by game, OS and audience: a Poisson model with hierarchical shrinkage.

The rate of an audience is a product of factors, from coarse to fine. Each factor is the ratio of a
group's observed installs to those predicted by the coarser factors, shrunk towards 1 by a gamma
prior. Sparse groups therefore stay close to their parent's rate, and unseen groups fall back to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.metrics import total
from playledger.operators.joins import join_null_safe
from playledger.reports.campaigns import AUDIENCE_KEYS
from playledger.schemas import DOUBLE, INT, record, string_schema
from playledger.sources.scratch import cached

GROUPING_LEVELS = [[], ["age"], ["os"], ["game_name", "os"], AUDIENCE_KEYS]
# The strength of the prior, in installs.
PRIOR_INSTALLS = 10.0

MODEL_SCHEMA = record(record(level=INT), string_schema(*AUDIENCE_KEYS), factor=DOUBLE)


def aggregate_by_audience(costs: DataFrame) -> DataFrame:
    """Sum impressions and installs per audience, over rows with impressions > 0 and installs >= 0."""
    return (
        costs.filter((F.col("impressions") > 0) & (F.col("install") >= 0))
        .groupBy(AUDIENCE_KEYS)
        .agg(
            total("impressions").alias("impressions"),
            total("install").alias("installs"),
        )
    )


def train_install_rates(costs: DataFrame, path: str) -> None:
    """Fit the factors and save them as Parquet under ``path``, which must not exist yet."""
    with cached(aggregate_by_audience(costs)) as audiences:
        installs, impressions = audiences.agg(
            total("installs"), total("impressions")
        ).first()
        base_rate = float(installs / impressions) if impressions else 0.0
        fitted = audiences.withColumns(
            {
                "factor_0": F.lit(base_rate),
                "expected": F.col("impressions").cast("double") * base_rate,
            }
        )
        for level, keys in list(enumerate(GROUPING_LEVELS))[1:]:
            window = Window.partitionBy(keys)
            observed = F.sum(F.col("installs").cast("double")).over(window)
            factor = (observed + PRIOR_INSTALLS) / (
                F.sum("expected").over(window) + PRIOR_INSTALLS
            )
            fitted = fitted.withColumn(f"factor_{level}", factor).withColumn(
                "expected", F.col("expected") * F.col(f"factor_{level}")
            )
        factors = F.array(*[f"factor_{level}" for level in range(len(GROUPING_LEVELS))])
        groups = fitted.select(factors.alias("factors"), _explode_grouping_levels())
        model = (
            groups.withColumn("factor", F.get("factors", "level"))
            .to(MODEL_SCHEMA)
            .distinct()
        )
        model.write.parquet(path)


def predict_installs(audiences: DataFrame, path: str) -> DataFrame:
    """Add ``predicted`` installs to ``aggregate_by_audience`` rows, using the model at ``path``."""
    model = audiences.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    groups = audiences.select(
        F.struct("*").alias("audience"), _explode_grouping_levels()
    )
    rate = F.coalesce(F.product("factor"), F.lit(0.0))
    return (
        join_null_safe(groups, model, ["level", *AUDIENCE_KEYS], "left")
        .groupBy("audience")
        .agg(rate.alias("rate"))
        .select(
            "audience.*",
            (F.col("audience.impressions") * F.col("rate")).alias("predicted"),
        )
    )


def _explode_grouping_levels() -> Column:
    """Explode an audience into one row per grouping level, with unused keys set to null."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(level).alias("level"),
                    *[
                        F.when(F.lit(name in keys), F.col(name)).alias(name)
                        for name in AUDIENCE_KEYS
                    ],
                )
                for level, keys in enumerate(GROUPING_LEVELS)
            ]
        )
    )
