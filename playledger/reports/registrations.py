"""User growth and cross-game overlap reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.metrics import safe_divide
from playledger.operators.relational import trailing_days_window
from playledger.schemas import ACCOUNT_KEYS


def compute_daily_growth(users: DataFrame) -> DataFrame:
    """Count daily, trailing seven-day and cumulative new users per game, OS and day.

    ``second_os_users`` counts users whose account had registered earlier on another OS.
    """
    first_reg_date = F.min("reg_date").over(Window.partitionBy(ACCOUNT_KEYS))
    window_7d = trailing_days_window(["game_name", "os"], "reg_date", 6)
    cumulative_window = window_7d.rangeBetween(Window.unboundedPreceding, 0)
    return (
        users.withColumn("second_os", F.col("reg_date") > first_reg_date)
        .groupBy("game_name", "os", "reg_date")
        .agg(
            F.count("*").alias("new_users"),
            F.count_if("second_os").alias("second_os_users"),
        )
        .withColumn("new_users_7d", F.sum("new_users").over(window_7d))
        .withColumn("total_users", F.sum("new_users").over(cumulative_window))
    )


def compute_game_overlap(users: DataFrame) -> DataFrame:
    """Count the uids shared by each pair of games, and how many joined each game first.

    To avoid a self-join, uids are counted by registration path (the games they joined and in what
    order), and only the distinct paths are exploded. All arrays hold one entry per game.
    """
    accounts = users.groupBy(ACCOUNT_KEYS).agg(F.min("reg_date").alias("reg_date"))
    registration_rank = F.rank().over(Window.partitionBy("uid").orderBy("reg_date"))
    path_counts = (
        accounts.withColumn("turn", registration_rank)
        .groupBy("uid")
        .agg(F.sort_array(F.collect_list(F.struct("game_name", "turn"))).alias("games"))
        .groupBy("games")
        .agg(F.count("*").alias("uids"))
    )
    game_totals = (
        path_counts.select(F.inline("games"), "uids")
        .groupBy("game_name")
        .agg(F.sum("uids").alias("accounts"))
        .agg(
            F.sort_array(F.collect_list(F.struct("game_name", "accounts"))).alias(
                "games"
            )
        )
    )
    game_pairs = _explode_game_pairs(game_totals).select(
        "game_a",
        "game_b",
        F.col("a.accounts").alias("accounts_a"),
        F.col("b.accounts").alias("accounts_b"),
    )
    uid_count = F.col("uids")
    rank_a = F.col("a.turn")
    rank_b = F.col("b.turn")
    overlaps = (
        _explode_game_pairs(path_counts)
        .groupBy("game_a", "game_b")
        .agg(
            F.sum(uid_count).alias("shared"),
            F.sum(F.when(rank_a < rank_b, uid_count)).alias("a_first"),
            F.sum(F.when(rank_b < rank_a, uid_count)).alias("b_first"),
        )
    )
    union_size = F.col("accounts_a") + F.col("accounts_b") - F.col("shared")
    return (
        game_pairs.join(overlaps, ["game_a", "game_b"], "left")
        .fillna(0)
        .withColumn("jaccard", safe_divide("shared", union_size))
    )


def _explode_game_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted ``games`` array into pairs of entries, with ``a`` preceding ``b``."""
    remaining_games = F.slice("games", F.col("index") + 2, F.array_size("games"))
    return (
        df.select("*", F.posexplode("games").alias("index", "a"))
        .withColumn("b", F.explode(remaining_games))
        .withColumns({"game_a": F.col("a.game_name"), "game_b": F.col("b.game_name")})
    )
