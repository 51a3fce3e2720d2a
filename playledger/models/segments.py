"""Player segmentation by k-means clustering of recent activity patterns.

MLlib's k-means only supports random initialization. Initializing from bands of active-day counts
makes the segments deterministic, and the fit is never worse than those bands.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.literals import nested_literal
from playledger.schemas import USER_KEYS
from playledger.sources.scratch import cached

# An activity pattern (the ``habit`` column) is a bitmap's last four weeks, packed into an integer.
ACTIVITY_PATTERN_DAYS = 28
BAND_DAYS = 6
LOOKUP_DAYS = 4

Centroids = dict[int, list[float]]


@dataclass(frozen=True)
class Segmentation:
    """An expression that maps activity patterns to segments, and the centroid of each segment."""

    rule: Column
    means: list[list[float]]

    def assign(self, players: DataFrame) -> DataFrame:
        """Assign a segment to each recently active player with enough history."""
        active_days = F.bit_count("habit").alias("active_days")
        return _with_activity_pattern(players).select(
            *USER_KEYS, active_days, self.rule.alias("segment")
        )

    def save_means(self, spark: SparkSession, path: str) -> None:
        """Write each segment's centroid (the share of its players active on each day) to Parquet."""
        centroids = nested_literal(self.means, "array<array<double>>")
        df = spark.range(1, numPartitions=1).select(F.posexplode(centroids))
        df.toDF("segment", "mean").write.parquet(path)


def fit_segments(
    players: DataFrame, convergence_threshold: float = 0.99
) -> Segmentation:
    """Run Lloyd's algorithm until the share of players not reassigned reaches the threshold.

    Each iteration is one aggregation over the distinct activity patterns, weighted by player count.
    Segments are numbered in ascending order of mean active days.
    """
    patterns = (
        _with_activity_pattern(players)
        .groupBy("habit")
        .agg(F.count("*").alias("weight"))
    )
    rule = F.floor((F.bit_count("habit") - 1) / BAND_DAYS).cast("int")
    with cached(patterns):
        centroids, _ = _update_centroids(patterns, rule, rule)
        while centroids:
            new_rule = _nearest_centroid(centroids)
            new_centroids, unchanged_share = _update_centroids(patterns, rule, new_rule)
            if unchanged_share >= convergence_threshold:
                break
            rule, centroids = new_rule, new_centroids
    sorted_labels = sorted(centroids, key=lambda label: (sum(centroids[label]), label))
    segment_id = (
        F.array_position(F.lit(sorted_labels).cast("array<int>"), rule).cast("int") - 1
    )
    return Segmentation(segment_id, [centroids[label] for label in sorted_labels])


def _with_activity_pattern(players: DataFrame) -> DataFrame:
    recent = bitmaps.take_last_days(F.col("bitmap"), ACTIVITY_PATTERN_DAYS)
    eligible = players.filter(
        (F.octet_length("bitmap") >= ACTIVITY_PATTERN_DAYS) & recent.contains("1")
    )
    return eligible.withColumn("habit", F.conv(recent, 2, 10).cast("int"))


def _update_centroids(
    patterns: DataFrame, old_rule: Column, new_rule: Column
) -> tuple[Centroids, float]:
    """Return the centroids under ``new_rule`` and the share of players whose cluster is unchanged."""
    daily_sums = [
        f"sum(weight * bit_get(habit, {bit}))"
        for bit in reversed(range(ACTIVITY_PATTERN_DAYS))
    ]
    clusters = (
        patterns.withColumns({"old": old_rule, "new": new_rule})
        .groupBy("new")
        .agg(
            F.sum("weight").alias("players"),
            F.expr("sum(if(old = new, weight, 0))").alias("stayed"),
            F.expr(f"array({', '.join(daily_sums)})").alias("played"),
        )
        .collect()
    )
    centroids = {
        row.new: [count / row.players for count in row.played] for row in clusters
    }
    num_unchanged = sum(row.stayed for row in clusters)
    num_players = sum(row.players for row in clusters)
    return centroids, num_unchanged / max(1, num_players)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the label of the centroid nearest to an activity pattern, breaking ties by lowest label.

    Four days have only sixteen patterns, so a squared distance is a sum of seven table lookups.
    """
    offsets = range(0, ACTIVITY_PATTERN_DAYS, LOOKUP_DAYS)
    distance_tables = [
        {
            "label": label,
            "parts": [
                _squared_distances(centroid[i : i + LOOKUP_DAYS]) for i in offsets
            ],
        }
        for label, centroid in centroids.items()
    ]
    patterns = [
        F.shiftright("habit", ACTIVITY_PATTERN_DAYS - LOOKUP_DAYS - i) % 2**LOOKUP_DAYS
        for i in offsets
    ]

    def build_sort_key(entry: Column) -> Column:
        distance = sum(
            entry["parts"][index][pattern] for index, pattern in enumerate(patterns)
        )
        return F.struct(distance.alias("distance"), entry["label"].alias("label"))

    lookup = nested_literal(
        distance_tables, "array<struct<label: int, parts: array<array<double>>>>"
    )
    return F.array_min(F.transform(lookup, build_sort_key))["label"]


def _squared_distances(vector: list[float]) -> list[float]:
    """Return the squared distance from ``vector`` to every bit pattern, in binary order."""
    patterns = product((0, 1), repeat=len(vector))
    return [
        sum((bit - value) ** 2 for bit, value in zip(bits, vector)) for bits in patterns
    ]
