"""Least-squares linear regressions per game and OS, fitted with Spark's regression aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps

PLATFORM_KEYS = ["game_name", "os"]
MIN_CURVE_POINTS = 3


def fit_retention_power_law(
    players: DataFrame, fit_days: int = 60, horizon: int = 180
) -> DataFrame:
    """Fit day-n retention as ``a * n ** b``, then forecast retention and active days per new player."""
    n = F.col("n")
    log_retention, log_n = F.log("share"), F.log(n)
    curves = (
        players.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(fit_days))))
        .filter(n < F.octet_length("bitmap"))
        .groupBy(*PLATFORM_KEYS, "n")
        .agg(F.avg(bitmaps.is_active(F.col("bitmap"), n).cast("int")).alias("share"))
        .filter(F.col("share") > 0)
        .groupBy(PLATFORM_KEYS)
        .agg(
            F.count("*").cast("int").alias("points"),
            F.exp(F.regr_intercept(log_retention, log_n)).alias("a"),
            F.regr_slope(log_retention, log_n).alias("b"),
        )
        .filter(F.col("points") >= MIN_CURVE_POINTS)
    )
    days = F.sequence(F.lit(1), F.lit(horizon))
    return curves.withColumns(
        {
            f"retention_{horizon}": _fitted_retention(F.lit(horizon)),
            "expected_days": F.aggregate(
                days, F.lit(1.0), lambda acc, day: acc + _fitted_retention(day)
            ),
        }
    )


def estimate_organic_registrations(costs: DataFrame, users: DataFrame) -> DataFrame:
    """Fit daily registrations as ``organic + per_install * installs`` over the days with ads."""
    installs = costs.groupBy(*PLATFORM_KEYS, "day").agg(
        F.sum("install").alias("installs")
    )
    registrations = users.groupBy(*PLATFORM_KEYS, F.col("reg_date").alias("day")).agg(
        F.count("*").alias("users")
    )
    x = F.col("installs")
    y = F.coalesce("users", F.lit(0))
    # Days with users but no ads are excluded from the fit, but show the game has users on that OS.
    y_on_ad_days = F.when(x.isNotNull(), y)
    return (
        installs.join(registrations, [*PLATFORM_KEYS, "day"], "full")
        .dropna(subset=PLATFORM_KEYS)
        .groupBy(PLATFORM_KEYS)
        .agg(
            F.count(x).alias("days"),
            F.regr_intercept(y, x).alias("organic"),
            F.regr_slope(y, x).alias("per_install"),
            F.when(F.min(y_on_ad_days) < F.max(y_on_ad_days), F.regr_r2(y, x)).alias(
                "r2"
            ),
            ((F.min(x) < F.max(x)) & (F.count("users") > 0)).alias("fitted"),
        )
        .filter("fitted")
        .drop("fitted")
    )


def _fitted_retention(day: Column) -> Column:
    return F.least(F.lit(1.0), F.col("a") * F.pow(day, F.col("b")))
