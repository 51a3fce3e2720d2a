"""Test the models on held-out days and on synthetic data with known ground truth."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playledger.models import budget, churn, install_rate
from playledger.models.segments import fit_segments
from playledger.queries import study
from playledger.reports import estimates
from tests.builders import row_multiset, make_df, jan

PLAYER_SCHEMA = "game_name string, os string, uid string, bitmap string"
COST_SCHEMA = """day date, campaign_name string, game_name string, os string, age string, gender string,
    spend decimal(24,9), impressions decimal(24,9), install decimal(24,9)"""
CAMPAIGN_SCHEMA = """campaign_name string, game_name string, os string, days_observed int,
    elasticity double, scale double, retention double, current_spend double"""


def players(spark, bitmaps):
    return make_df(
        spark,
        PLAYER_SCHEMA,
        [("g", "gp", str(n), bitmap) for n, bitmap in enumerate(bitmaps)],
    )


def test_churn_features_have_no_target_leakage(spark):
    same_history_df = players(spark, ["1010" + "0000000", "1010" + "1111111"])
    examples_df = churn.build_training_examples(same_history_df)
    assert row_multiset(examples_df) == {
        (1, 4, 2, 2, 1.0, 1.0): 1,
        (1, 4, 2, 2, 0.0, 1.0): 1,
    }


def test_saved_churn_model_scores_unseen_players(spark, tmp_path):
    path = f"{tmp_path}/model"
    churn.train_churn_model(players(spark, ["1" * 40, "1" + "0" * 39] * 50), path)
    scores_df = churn.score_churn(players(spark, ["1" * 20, "1" + "0" * 19]), path)
    active_score, churned_score = (
        row.probability for row in scores_df.sort("uid").collect()
    )
    assert active_score < 0.1 and churned_score > 0.9


def test_segments_cluster_by_activity_pattern_not_active_day_count(spark, tmp_path):
    weekends = "0000011" * 4
    early_churn = "1" * 6 + "0" * 22
    bitmaps = (
        [weekends] * 5
        + ["0" * 7 + weekends[7:]]
        + [early_churn] * 5
        + ["1" * 8 + "0" * 20]
    )
    model = fit_segments(players(spark, bitmaps))
    assignments = (
        model.assign(players(spark, bitmaps)).sort(F.col("uid").cast("int")).collect()
    )
    assert [row.segment for row in assignments] == [1] * 6 + [0] * 6
    model.save_means(spark, f"{tmp_path}/means")
    centroids = dict(spark.read.parquet(f"{tmp_path}/means").collect())
    assert centroids[0] == pytest.approx([1] * 6 + [1 / 6] * 2 + [0] * 20)


def test_install_rate_model_fits_and_generalizes_to_unseen_audiences(spark, tmp_path):
    def make_audience(game, age, installs):
        return dict(
            game_name=game, os="gp", age=age, impressions=10**6, install=installs
        )

    train_rows = [
        make_audience("a", "young", 4000),
        make_audience("a", "old", 1000),
        make_audience("b", "young", 2000),
    ]
    install_rate.train_install_rates(
        make_df(spark, COST_SCHEMA, train_rows), f"{tmp_path}/model"
    )
    test_df = make_df(
        spark,
        COST_SCHEMA,
        [*train_rows, make_audience("b", "old", 0), make_audience("c", None, 0)],
    )
    scored_df = install_rate.predict_installs(
        install_rate.aggregate_by_audience(test_df), f"{tmp_path}/model"
    )
    predicted = {(row.game_name, row.age): row.predicted for row in scored_df.collect()}
    for row in train_rows:
        assert predicted[row["game_name"], row["age"]] == pytest.approx(
            row["install"], rel=0.01
        )
    assert predicted["b", "old"] < 1000
    assert predicted["c", None] == pytest.approx(7000 / 3, rel=0.01)


def test_response_curves_recover_known_elasticity(spark):
    spends = [Decimal(10 * 4 ** (n % 5)) for n in range(56)]
    rows = [
        {
            "day": jan(31) - timedelta(n),
            "spend": spend,
            "install": round(30 * spend.sqrt()),
        }
        for n, spend in enumerate(spends)
    ]
    curve = budget.fit_response_curves(
        make_df(spark, COST_SCHEMA, rows), jan(31)
    ).first()
    assert (curve.elasticity, curve.scale) == pytest.approx((0.5, 30), rel=0.02)
    assert curve.current_spend == sum(spends[:7])


def test_response_curves_outperform_prior_week_baseline_on_holdout(spark, data_dir):
    costs_df = study.costs(spark, f"{data_dir}/sf0.01")
    as_of = study.LAST_TRAINING_DAY
    campaign_keys = ["campaign_name", "os"]
    day_offset = F.datediff("day", F.lit(as_of))
    daily_df = costs_df.groupBy(*campaign_keys, "day").agg(
        F.sum("spend").alias("spend"), F.sum("install").alias("installs")
    )
    prior_week = daily_df.filter(day_offset.between(-6, 0)).groupBy(campaign_keys)
    predicted = F.col("scale") * F.pow("spend", "elasticity")
    model_error, baseline_error = (
        daily_df.filter(day_offset.between(1, 7) & (F.col("spend") > 0))
        .join(budget.fit_response_curves(costs_df, as_of), campaign_keys)
        .join(prior_week.agg(F.avg("installs").alias("usual")), campaign_keys)
        .select(
            [
                F.sum(F.abs(forecast - F.col("installs")))
                for forecast in (predicted, F.col("usual"))
            ]
        )
        .first()
    )
    assert model_error < baseline_error


def test_backtest_excludes_holdout_days_from_training(spark):
    """With one training day and an elasticity of 0.5, the fitted curve is 10 * sqrt(spend)."""
    observations = [(1, 4, 20), (2, 16, 43), (3, 1, 9), (4, 0, 5)]
    rows = [
        {"day": jan(day), "spend": Decimal(s), "install": Decimal(n)}
        for day, s, n in observations
    ]
    new_campaign = {
        "day": jan(2),
        "campaign_name": "new",
        "spend": Decimal(1),
        "install": Decimal(1),
    }
    backtest_df = budget.backtest_curves(
        make_df(spark, COST_SCHEMA, [*rows, new_campaign]), jan(1), (0.5, 0.5)
    )
    assert row_multiset(backtest_df) == {
        (None, None, None, 0.5, 2, 52, 40 + 10, 3 + 1, 37 + 4): 1
    }


def test_budget_reallocation_is_pairwise_optimal(spark):
    uniform = random.Random(3).uniform
    rows = [
        (
            str(n),
            "g",
            "gp",
            9,
            uniform(0.1, 0.95),
            uniform(0, 3) * bool(n),
            uniform(0.1, 0.3),
            uniform(5, 900),
        )
        for n in range(30)
    ]
    unknown_game_row = ("unknown game", None, "gp", 9, 0.5, 9.0, None, 100.0)
    curves_df = make_df(spark, CAMPAIGN_SCHEMA, [*rows, unknown_game_row])
    plan = budget.reallocate_budget(
        curves_df.withColumn("fitted_elasticity", curves_df.elasticity)
    ).collect()
    assert sum(c.proposed_spend for c in plan) == pytest.approx(
        sum(c.current_spend for c in plan)
    )
    assert [c.proposed_spend for c in plan if c.retention is None] == [100]

    eligible = [c for c in plan if c.retention is not None]
    marginal_returns = {
        c: c.elasticity * c.proposed_retained / c.proposed_spend for c in eligible
    }
    marginal_gains = [
        marginal_returns[c]
        for c in eligible
        if c.proposed_spend < 1.999 * c.current_spend
    ]
    marginal_losses = [
        marginal_returns[c]
        for c in eligible
        if c.proposed_spend > 0.501 * c.current_spend
    ]
    assert max(marginal_gains) <= 1.0001 * min(marginal_losses)


def test_budget_plan_uses_full_cost_and_player_history(spark):
    ad = {"campaign_name": "c", "game_name": "g", "os": "gp", "spend": Decimal(1)}
    installs_by_day = {jan(31): Decimal(2), jan(31) - timedelta(900): Decimal(4)}
    costs_df = make_df(
        spark,
        COST_SCHEMA,
        [{**ad, "day": day, "install": n} for day, n in installs_by_day.items()],
    )
    [plan] = budget.plan_budget(
        costs_df, players(spark, ["1" * 900, "10000000"]), jan(31)
    ).collect()
    assert (plan.days_observed, plan.retention) == (2, 0.5)
    assert budget.fit_response_curves(costs_df, jan(31)).first().scale == 3


def test_budget_plan_applies_custom_limits_and_flags_clamped_rows(spark):
    rows = [
        (
            jan(day),
            name,
            "g",
            "gp",
            None,
            None,
            Decimal(day**2),
            None,
            Decimal(day**power),
        )
        for name, power in (("steep", 3), ("flat", 1))
        for day in range(1, 32)
    ]
    inputs = make_df(spark, COST_SCHEMA, rows), players(spark, ["1" * 9]), jan(31)
    flat, steep = (
        budget.plan_budget(*inputs, 1.25, (0.2, 0.9)).sort("campaign_name").collect()
    )
    assert (
        steep.fitted_elasticity > 1.3
        and steep.elasticity == 0.9
        and steep.elasticity_limited
    )
    assert flat.elasticity == flat.fitted_elasticity and not flat.elasticity_limited
    assert flat.proposed_spend == pytest.approx(flat.current_spend / 1.25)
    assert flat.change_limited and not steep.change_limited


def test_sketches_stay_accurate_at_high_cardinality(spark):
    """Simulate 100,000 daily logins, half by new users; two heavy hitters send 1% and 0.25%."""
    index = F.col("id") % 100_000
    day = (F.col("id") / 100_000).cast("int")
    uid = F.when(index % 100 == 0, "bot").when(index % 400 == 1, "")
    logins_df = spark.range(1_400_000).select(
        F.lit("g").alias("game_name"),
        F.date_add(F.lit(jan(1)), day).alias("day"),
        uid.otherwise((index + day * 50_000).cast("string")).alias("uid"),
    )
    regular_share = 0.9875
    active_users_df = estimates.estimate_active_users(
        estimates.build_daily_user_sketches(logins_df)
    )
    latest_counts = (
        active_users_df.filter(F.col("day") == jan(14))
        .select("dau", "wau", "mau")
        .first()
    )
    assert latest_counts == pytest.approx(
        [regular_share * n for n in (100_000, 400_000, 750_000)], rel=0.03
    )
    [week] = estimates.estimate_weekly_returning_users(logins_df).collect()
    assert week.returning_users == pytest.approx(
        regular_share * 50_000, abs=0.01 * 750_000
    )
    heavy_hitters = {
        row.uid: row.logins for row in estimates.find_heavy_hitters(logins_df).collect()
    }
    assert heavy_hitters == pytest.approx(
        {"bot": 14_000, "": 3_500}, abs=0.0003 * 1_400_000
    )
