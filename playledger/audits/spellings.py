"""Audits for misspelled game names in campaign names, which leave spend unattributed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.metrics import amount, total
from playledger.functions.names import game_from_campaign

SEGMENT_JOIN_KEY = ["length", "piece_no", "piece"]


def find_alias_candidates(
    staging: DataFrame, registry: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unrecognized game token with its spend and closest matching game, if any."""
    games = registry.select("game_name").distinct()
    campaigns = staging.groupBy("campaign_name").agg(
        F.count("*").alias("staged_rows"), F.sum(amount(F.col("spend"))).alias("spend")
    )
    tokens = (
        campaigns.withColumn("token", game_from_campaign(F.col("campaign_name")))
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count("*").alias("campaigns"),
            F.sum("staged_rows").alias("staged_rows"),
            total("spend").alias("spend"),
        )
    )
    suggestions = tokens.join(
        fuzzy_match_games(tokens, games, max_distance), "token", "left"
    )
    return suggestions.filter(~F.col("distance").eqNullSafe(0))


def fuzzy_match_games(
    tokens: DataFrame, games: DataFrame, max_distance: int
) -> DataFrame:
    """Match each ``token`` to the closest ``game_name`` within ``max_distance`` edits.

    Each name is split into ``max_distance + 1`` segments, so any matching token contains at least
    one segment unchanged, shifted by at most ``max_distance`` positions. Joining on segments finds
    every match without a cross join. Ties are broken by name in ascending order.
    """
    num_segments = max_distance + 1
    segment_indices = F.explode(F.lit(list(range(num_segments))))
    offsets = F.explode(F.lit(list(range(-max_distance, max_distance + 1))))
    game_segments = (
        games.withColumn("length", F.length("game_name"))
        .withColumn("piece_no", segment_indices)
        .withColumn(
            "piece", _extract_segment(F.col("game_name"), num_segments, shift=F.lit(0))
        )
    )
    token_segments = (
        tokens.select("token", offsets.alias("growth"))
        .withColumn("length", F.length("token") - F.col("growth"))
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", offsets)
        .withColumn(
            "piece",
            _extract_segment(F.col("token"), num_segments, shift=F.col("shift")),
        )
    )
    match = F.struct(
        F.levenshtein("token", "game_name").alias("distance"),
        F.col("game_name").alias("suggestion"),
    )
    return (
        token_segments.join(game_segments, SEGMENT_JOIN_KEY)
        .groupBy("token")
        .agg(F.min(match).alias("best"))
        .select("token", "best.suggestion", "best.distance")
        .filter(F.col("distance") <= max_distance)
    )


def _extract_segment(text: Column, num_segments: int, shift: Column) -> Column:
    """Extract segment ``piece_no``, using the bounds for a name of ``length`` plus ``shift``."""
    start, end = (
        F.floor(F.col("length") * (F.col("piece_no") + offset) / num_segments).cast(
            "int"
        )
        for offset in (0, 1)
    )
    return F.substring(text, start + shift + 1, end - start)
