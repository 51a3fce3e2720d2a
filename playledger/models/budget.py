"""Allocate next week's ad budget to maximize retained players.

A campaign's daily installs are modelled as ``scale * spend ** elasticity``, where an elasticity
below 1 gives diminishing returns. The optimal allocation equalizes marginal yield across campaigns,
subject to a cap on spend changes. The cap exists because the curves are fitted to observational
rather than experimental data. The full history and all players are used. The elasticity bounds and
the change cap are configurable, and rows constrained by either are flagged.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.metrics import safe_divide
from playledger.operators.joins import join_null_safe
from playledger.sources.scratch import materialize

CAMPAIGN_KEY = ["campaign_name", "game_name", "os"]
RETENTION_DAY = 7

# Elasticity shrinks towards this prior when a campaign's spend has little variance. The prior's
# weight, PRIOR_VARIATION, is expressed as a sum of squared deviations of log spend.
PRIOR_ELASTICITY = 0.7
PRIOR_VARIATION = 2.0
# Pseudo-count of players used to smooth per-OS retention towards the game's overall retention.
PRIOR_PLAYERS = 50

ELASTICITY_RANGE = (0.1, 0.95)
MAX_CHANGE = 2.0

SEARCH_POINTS = 64
# The search stops once the bracketing allocations differ by less than this fraction of the budget.
SEARCH_TOLERANCE = 1e-6


def fit_response_curves(
    costs: DataFrame,
    as_of: date,
    elasticity_range: tuple[float, float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Fit a response curve for each campaign with spend in the week ending on ``as_of``.

    ``current_spend`` is that week's total. ``fitted_elasticity`` is estimated from the campaign's
    full history. Optimization requires diminishing returns, so ``elasticity`` is that estimate
    clamped to ``elasticity_range``. ``average_yield`` is installs per dollar over the full history.
    """
    if not 0 < elasticity_range[0] <= elasticity_range[1] < 1:
        raise ValueError("elasticity_range must lie between 0 and 1")
    spend = F.col("spend")
    installs = F.col("installs")
    daily_spend = _aggregate_daily_spend(costs.filter(F.col("day") <= as_of))
    x, y = F.log(spend), F.log(installs + 0.5)
    slope = (F.regr_sxy(y, x) + PRIOR_VARIATION * PRIOR_ELASTICITY) / (
        F.regr_sxx(y, x) + PRIOR_VARIATION
    )
    # Calibrate the scale so that predicted installs at the observed spends sum to actual installs.
    unscaled_installs = F.aggregate(
        "spends",
        F.lit(0.0),
        lambda acc, amount: acc + F.pow(amount, F.col("elasticity")),
    )
    is_last_week = F.col("day") > as_of - timedelta(days=7)
    return (
        daily_spend.groupBy(CAMPAIGN_KEY)
        .agg(
            F.count("*").cast("int").alias("days_observed"),
            slope.alias("fitted_elasticity"),
            F.sum(F.when(is_last_week, spend)).alias("current_spend"),
            F.sum(installs).alias("installs"),
            safe_divide(F.sum(installs), F.sum(spend)).alias("average_yield"),
            F.collect_list(spend).alias("spends"),
        )
        .filter(F.col("current_spend").isNotNull())
        .withColumn(
            "elasticity",
            _clamp(F.col("fitted_elasticity"), *map(F.lit, elasticity_range)),
        )
        .withColumn("scale", installs / unscaled_installs)
        .drop("installs", "spends")
    )


def backtest_curves(
    costs: DataFrame,
    as_of: date,
    elasticity_range: tuple[float, float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Evaluate curves fitted up to ``as_of`` on each campaign's subsequent days with spend.

    ``curve_error`` is the sum of absolute errors in daily installs. ``flat_error`` is the same
    metric for a constant cost-per-install baseline, which a curve should beat before it is used
    for budgeting.
    """
    holdout = _aggregate_daily_spend(costs.filter(F.col("day") > as_of))
    curve_prediction = F.col("scale") * F.pow("spend", "elasticity")
    baseline_prediction = F.col("average_yield") * F.col("spend")
    return (
        join_null_safe(
            holdout,
            fit_response_curves(costs, as_of, elasticity_range),
            CAMPAIGN_KEY,
            "inner",
        )
        .groupBy(*CAMPAIGN_KEY, "elasticity")
        .agg(
            F.count("*").cast("int").alias("days_tested"),
            F.sum("installs").alias("installs"),
            F.sum(curve_prediction).alias("predicted_installs"),
            F.sum(F.abs(curve_prediction - F.col("installs"))).alias("curve_error"),
            F.sum(F.abs(baseline_prediction - F.col("installs"))).alias("flat_error"),
        )
    )


def with_retention(curves: DataFrame, players: DataFrame) -> DataFrame:
    """Add the smoothed day-7 ``retention`` for each campaign's game and OS.

    Retention is null if the campaign name maps to no game with players who have reached day 7.
    """
    tenure_days = F.octet_length("bitmap") - 1
    counts_by_os = (
        players.filter(tenure_days >= RETENTION_DAY)
        .groupBy("game_name", "os")
        .agg(
            F.count("*").alias("players"),
            F.count_if(bitmaps.is_active(F.col("bitmap"), RETENTION_DAY)).alias(
                "retained"
            ),
        )
    )
    retention_by_game = counts_by_os.groupBy("game_name").agg(
        safe_divide(F.sum("retained"), F.sum("players")).alias("game_retention")
    )
    smoothed_retention = (
        F.col("retained") + PRIOR_PLAYERS * F.col("game_retention")
    ) / (F.col("players") + PRIOR_PLAYERS)
    return (
        curves.join(retention_by_game, "game_name", "left")
        .join(counts_by_os, ["game_name", "os"], "left")
        .fillna(0, ["players", "retained"])
        .select(*curves.columns, smoothed_retention.alias("retention"))
    )


def reallocate_budget(
    campaigns: DataFrame, max_change: float = MAX_CHANGE
) -> DataFrame:
    """Reallocate current weekly spend, changing each campaign by at most a factor of ``max_change``.

    Campaigns with null retention cannot be evaluated and keep their current spend.
    ``elasticity_limited`` and ``change_limited`` flag rows where a constraint was binding.
    """
    if max_change < 1:
        raise ValueError("max_change is a factor of at least 1")
    current_spend = F.col("current_spend")
    has_retention = F.col("retention").isNotNull()
    optimal_spend = F.when(
        has_retention, _solve_optimal_spend(campaigns.filter(has_retention), max_change)
    )
    abs_log_change = F.abs(F.log(F.col("proposed_spend") / current_spend))
    return campaigns.withColumn(
        "proposed_spend", F.coalesce(optimal_spend, current_spend)
    ).select(
        "campaign_name",
        "game_name",
        "os",
        "days_observed",
        "fitted_elasticity",
        "elasticity",
        (F.col("elasticity") != F.col("fitted_elasticity")).alias("elasticity_limited"),
        "retention",
        "current_spend",
        "proposed_spend",
        (
            has_retention & (abs_log_change >= math.log(max_change) - SEARCH_TOLERANCE)
        ).alias("change_limited"),
        _weekly_retained(current_spend).alias("current_retained"),
        _weekly_retained(F.col("proposed_spend")).alias("proposed_retained"),
    )


def plan_budget(
    costs: DataFrame,
    players: DataFrame,
    as_of: date,
    max_change: float = MAX_CHANGE,
    elasticity_range: tuple[float, float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Return current and proposed weekly spend and expected retained players per active campaign."""
    campaigns = with_retention(
        fit_response_curves(costs, as_of, elasticity_range), players
    )
    return reallocate_budget(materialize(campaigns, "response-curves"), max_change)


def _aggregate_daily_spend(costs: DataFrame) -> DataFrame:
    return (
        costs.groupBy(*CAMPAIGN_KEY, "day")
        .agg(
            F.sum("spend").cast("double").alias("spend"),
            F.greatest(F.sum("install").cast("double"), F.lit(0.0)).alias("installs"),
        )
        .filter(F.col("spend") > 0)
    )


def _weekly_retained(spend: Column) -> Column:
    return (
        7 * F.col("retention") * F.col("scale") * F.pow(spend / 7, F.col("elasticity"))
    )


def _log_marginal_yield(spend: Column) -> Column:
    """Return the log of marginal retained players per dollar, floored to stay finite at zero."""
    return F.log(
        F.greatest(F.col("elasticity") * _weekly_retained(spend) / spend, F.lit(1e-12))
    )


def _spend_at_marginal_yield(log_yield: Column, max_change: float) -> Column:
    """Return the spend at which log marginal yield is ``log_yield``, bounded by ``max_change``."""
    current_spend = F.col("current_spend")
    max_log_change = F.lit(math.log(max_change))
    log_change = (_log_marginal_yield(current_spend) - log_yield) / (
        1 - F.col("elasticity")
    )
    return current_spend * F.exp(_clamp(log_change, -max_log_change, max_log_change))


def _solve_optimal_spend(campaigns: DataFrame, max_change: float) -> Column:
    """Solve for each campaign's spend at the common marginal yield that exhausts the budget.

    Total spend decreases as the target yield increases. Each iteration evaluates a grid of yields
    in one aggregation and narrows to the two points that bracket the budget. Interpolating between
    the final two allocations matches the budget exactly.
    """
    current_spend = F.col("current_spend")
    budget, low, high = campaigns.agg(
        F.sum(current_spend),
        F.min(_log_marginal_yield(current_spend * max_change)),
        F.max(_log_marginal_yield(current_spend / max_change)),
    ).first()
    if budget is None:
        return current_spend
    max_total, min_total = math.inf, 0.0
    while max_total - min_total > SEARCH_TOLERANCE * budget:
        step = (high - low) / SEARCH_POINTS
        totals = dict(
            campaigns.withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(SEARCH_POINTS)))
            )
            .groupBy("point")
            .agg(
                F.sum(_spend_at_marginal_yield(low + F.col("point") * step, max_change))
            )
            .collect()
        )
        grid_idx = max(
            (i for i in range(SEARCH_POINTS) if totals[i] >= budget), default=0
        )
        low, high = low + grid_idx * step, low + (grid_idx + 1) * step
        max_total = totals[grid_idx]
        min_total = totals[grid_idx + 1]
    weight = (
        min(1.0, max(0.0, (budget - min_total) / (max_total - min_total)))
        if max_total > min_total
        else 0.0
    )
    return weight * _spend_at_marginal_yield(F.lit(low), max_change) + (
        1 - weight
    ) * _spend_at_marginal_yield(F.lit(high), max_change)


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)
