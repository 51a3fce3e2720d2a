"""Parse CSV reports exported manually from the ads console, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.csv_text import split_cells, split_records, unquote
from playledger.functions.dates import valid_day
from playledger.functions.names import os_from_ad_name
from playledger.operators.relational import with_column_evaluated_once
from playledger.schemas import ADS_STAGING

# Required CSV headers, mapped to their staging columns.
REQUIRED_HEADERS = {
    "Ad name": "campaign_name",
    "Age": "age",
    "Gender": "gender",
    "Reporting starts": "date_start",
    "Reporting ends": "date_stop",
    "Amount spent (USD)": "spend",
    "Impressions": "impressions",
    "Reach": "reach",
    "Mobile app installs": "install",
}

# Cell values that are parsed as null.
NULL_VALUES = ["", "N/A"]

MISSING_HEADER = "missing_header"


def parse_export_records(exports: DataFrame) -> DataFrame:
    """Parse each CSV record into a row, with the required cells as string staging columns.

    A file missing a required header instead yields one row with null cells and a rejection
    ``reason``. Empty, missing and ``N/A`` cells become null; other values are unchanged.
    """
    header = F.transform(split_cells(F.get("records", 0)), unquote)
    header_positions = F.array(
        *[F.array_position("header", name).cast("int") for name in REQUIRED_HEADERS]
    )
    has_all_headers = F.coalesce(F.array_min("places") > 0, F.lit(False))
    body = F.slice("records", 2, F.array_size("records"))
    lines = F.when(has_all_headers, body).otherwise(F.array(F.lit(None).cast("string")))
    records = (
        exports.select(
            "export_id", "file_name", split_records(F.col("content")).alias("records")
        )
        .withColumn("header", header)
        .withColumn("places", header_positions)
        .select(
            "export_id",
            "file_name",
            "places",
            F.posexplode(lines).alias("position", "record"),
        )
        # Spread a large file's records across partitions before the expensive cell parsing.
        .hint("rebalance")
    )
    return with_column_evaluated_once(
        records, "cells", split_cells(F.col("record"))
    ).select(
        "export_id",
        "file_name",
        F.when(has_all_headers, F.col("position")).alias("position"),
        *[
            _get_cell(index).alias(name)
            for index, name in enumerate(REQUIRED_HEADERS.values())
        ],
        F.when(~has_all_headers, MISSING_HEADER).alias("reason"),
    )


def validate_exports(exports: DataFrame, require_day: bool = False) -> DataFrame:
    """Convert exports to staging rows with their source file, position and rejection ``reason``.

    Exports have no campaign, ad set or clicks, so the ad name is used for the first two and clicks
    are ``''``. A record is rejected if no OS can be derived from its ad name or, when
    ``require_day`` is set, if it has no valid date.
    """
    invalid_day = F.lit(require_day) & valid_day(F.col("date_start")).isNull()
    record_reason = F.when(F.col("os").isNull(), "no_os").when(
        invalid_day, "invalid_day"
    )
    derived_columns = {
        "imp_date": F.col("date_start"),
        "adset_name": F.col("campaign_name"),
        "os": os_from_ad_name(F.col("campaign_name")),
        "clicks": F.lit(""),
    }
    return (
        parse_export_records(exports)
        .withColumns(derived_columns)
        .withColumn("reason", F.coalesce("reason", record_reason))
        .select("export_id", "file_name", "position", *ADS_STAGING.names, "reason")
    )


def _get_cell(index: int) -> Column:
    text = unquote(F.get("cells", F.col("places")[index] - 1))
    return F.when(~text.isin(NULL_VALUES), text)
