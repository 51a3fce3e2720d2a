"""Validate and parse raw JSON responses from the ads API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playledger.functions.attribution import (
    CLICK_WINDOW,
    SKAN_WINDOW,
    VIEW_WINDOW,
    get_install_action,
)
from playledger.functions.json_text import is_valid_json, parse_json_object
from playledger.operators.relational import with_column_evaluated_once
from playledger.operators.screening import filter_accepted
from playledger.schemas import AD_ACTION, AD_RECORD_STRING_FIELDS, STRING, record

# Nested elements stay as JSON strings at each level, so a malformed element parses to nulls
# without affecting the other elements in its array.
BODY_SCHEMA = record(data=ArrayType(STRING), error=STRING)
RECORD_SCHEMA = record(AD_RECORD_STRING_FIELDS, actions=ArrayType(STRING))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the unparsed ``records`` and a rejection ``reason`` for responses with no ``data`` array."""
    body, parsed = F.col("body"), F.col("parsed")
    reason = (
        F.when(parsed["data"].isNotNull(), None)
        .when(body.isNull(), "no_body")
        .when(parsed["error"].isNotNull(), "api_error")
        .when(is_valid_json(body), "no_data")
        .otherwise("invalid_json")
    )
    return with_column_evaluated_once(
        responses, "parsed", parse_json_object(body, BODY_SCHEMA)
    ).select(
        *responses.columns, parsed["data"].alias("records"), reason.alias("reason")
    )


def explode_response_records(responses: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per record, with ``position`` and parsed ``actions``."""
    request_columns = ["response_id", "ad_name", "report_day"]
    actions = F.transform("actions", lambda action: F.from_json(action, AD_ACTION))
    return (
        responses.select(
            *request_columns, F.posexplode("records").alias("position", "record")
        )
        .select(
            *request_columns,
            "position",
            F.inline(F.array(F.from_json("record", RECORD_SCHEMA))),
        )
        .withColumn("actions", actions)
    )


def flatten_responses(validated: DataFrame) -> DataFrame:
    """Flatten accepted responses into records, extracting install counts from their actions."""
    records = explode_response_records(filter_accepted(validated))
    return records.withColumn("install", get_install_action(F.col("actions"))).select(
        "response_id",
        "position",
        "ad_name",
        "report_day",
        *AD_RECORD_STRING_FIELDS.names,
        F.array_size("actions").alias("action_count"),
        F.col("install")[CLICK_WINDOW].alias("install_click"),
        F.col("install")[VIEW_WINDOW].alias("install_view"),
        F.col("install")[SKAN_WINDOW].alias("install_skan"),
    )
