"""Convert raw staging strings to typed cost and install rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import valid_day
from playledger.functions.metrics import METRIC_DECIMAL_TYPE, has_invalid_metric, metric
from playledger.functions.names import Aliases, resolve_game_alias, game_from_campaign
from playledger.operators.screening import filter_accepted
from playledger.schemas import ADS_COST, METRICS


def validate_staging(staging: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to staging rows with an invalid date or metric."""
    invalid_metric = has_invalid_metric(*map(F.col, METRICS))
    reason = F.when(valid_day(F.col("imp_date")).isNull(), "invalid_day").when(
        invalid_metric, "junk_metric"
    )
    return staging.withColumn("reason", reason)


def build_cost_facts(staging: DataFrame, aliases: Aliases | None = None) -> DataFrame:
    """Build one cost table row per valid staging row, without aggregating."""
    return _cast_staging_rows(staging, aliases).to(ADS_COST)


def build_report_costs(staging: DataFrame, aliases: Aliases | None = None) -> DataFrame:
    """Build cost rows for report aggregation directly from staging, bypassing the cost table."""
    return prepare_report_costs(_cast_staging_rows(staging, aliases))


def prepare_report_costs(facts: DataFrame) -> DataFrame:
    """Prepare cost rows for reports: rename ``dtstatdate`` to ``day`` and fill null metrics with 0."""
    filled_metrics = {
        name: F.coalesce(F.col(name).cast(METRIC_DECIMAL_TYPE), F.lit(0))
        for name in METRICS
    }
    return facts.withColumnRenamed("dtstatdate", "day").withColumns(filled_metrics)


def with_game_name(df: DataFrame, aliases: Aliases | None) -> DataFrame:
    """Add ``game_name``, extracted from the campaign name with aliases resolved."""
    extracted = df.withColumn("game_name", game_from_campaign(F.col("campaign_name")))
    return extracted.withColumn(
        "game_name", resolve_game_alias(F.col("game_name"), aliases)
    )


def _cast_staging_rows(staging: DataFrame, aliases: Aliases | None) -> DataFrame:
    return with_game_name(filter_accepted(validate_staging(staging)), aliases).select(
        F.col("imp_date").try_cast("date").alias("dtstatdate"),
        "campaign_name",
        "game_name",
        "os",
        "age",
        "gender",
        *[metric(F.col(name)).alias(name) for name in METRICS],
    )
