"""Forecast the activity states of existing players with a Markov chain."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.metrics import safe_divide

STATES = ["active", "cooling", "dormant"]
# A player is "cooling" if they are inactive today but were active within this many previous days.
COOLING_DAYS = 6


def forecast_states(
    players: DataFrame, as_of: date, lookback_days: int = 28, horizon_days: int = 30
) -> DataFrame:
    """Forecast daily player counts by game and state for ``horizon_days`` days after ``as_of``.

    Transition probabilities are estimated from transitions ending in the last ``lookback_days``
    days. A state with no observed transitions is treated as absorbing. New players are not modelled.
    """
    counts_by_game = _count_states_and_transitions(players, lookback_days)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    expected_counts = F.aggregate(
        F.sequence(F.lit(1), "step"),
        F.col("today"),
        lambda acc, _: _apply_transitions(acc),
    )
    return (
        counts_by_game.withColumn("step", steps)
        .withColumn("expected", expected_counts)
        .select(
            "game_name", F.date_add(F.lit(as_of), "step").alias("day"), "expected.*"
        )
    )


def _count_states_and_transitions(players: DataFrame, lookback_days: int) -> DataFrame:
    """Return one row per game with its current state counts (``today``) and transition counts."""
    recent_bitmap = F.col("recent")
    days_ago = F.col("days_ago")
    truncated_bitmap = bitmaps.take_last_days(
        F.col("bitmap"), lookback_days + COOLING_DAYS + 1
    )
    # Aggregate before exploding: many players, especially dormant ones, share a recent history.
    history_counts = players.groupBy(
        "game_name", truncated_bitmap.alias("recent")
    ).count()
    transitions = history_counts.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_days - 1)))
    ).withColumns(
        {
            "origin": _player_state(recent_bitmap, days_ago + 1),
            "target": _player_state(recent_bitmap, days_ago),
        }
    )

    def count_players_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).cast("double")

    origin, target = F.col("origin"), F.col("target")
    state_counts = [
        count_players_if((days_ago == 0) & (target == state)).alias(state)
        for state in STATES
    ]
    transition_counts = [
        count_players_if((origin == from_state) & (target == to_state)).alias(
            f"{from_state}_to_{to_state}"
        )
        for from_state in STATES
        for to_state in STATES
    ]
    return transitions.groupBy("game_name").agg(
        F.struct(*state_counts).alias("today"), *transition_counts
    )


def _player_state(bitmap: Column, days_ago: Column) -> Column:
    """Return the player's state ``days_ago`` days ago, or null if they had not yet registered."""
    week_bitmap = bitmaps.take_last_days(
        bitmaps.drop_last_days(bitmap, days_ago), COOLING_DAYS + 1
    )
    return (
        F.when(week_bitmap.endswith("1"), "active")
        .when(week_bitmap.contains("1"), "cooling")
        .when(week_bitmap != "", "dormant")
    )


def _apply_transitions(state_counts: Column) -> Column:
    next_counts = [
        sum(
            state_counts[from_state] * _transition_probability(from_state, to_state)
            for from_state in STATES
        )
        for to_state in STATES
    ]
    return F.struct(*[count.alias(state) for count, state in zip(next_counts, STATES)])


def _transition_probability(from_state: str, to_state: str) -> Column:
    outgoing_count = sum(F.col(f"{from_state}_to_{state}") for state in STATES)
    return F.coalesce(
        safe_divide(f"{from_state}_to_{to_state}", outgoing_count),
        F.lit(float(from_state == to_state)),
    )
