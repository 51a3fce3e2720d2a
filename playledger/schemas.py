"""Explicit schemas for the inputs and the four core tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
AMOUNT = DecimalType(38, 9)

# An account is a uid within a game. A user is an account on one operating system.
ACCOUNT_KEYS = ["game_name", "uid"]
USER_KEYS = ["game_name", "os", "uid"]

METRICS = ["spend", "impressions", "reach", "clicks", "install"]


def record(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``, all nullable."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def string_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return record(**dict.fromkeys(names, STRING))


EVENT_LOG = record(game_name=STRING, time=TIMESTAMP, data=STRING, received_at=TIMESTAMP)

AD_LIST = string_schema("ad_name", "attribution_setting")

AD_ACTION = string_schema("action_type", "1d_click", "1d_view", "skan_click")

AD_RECORD_STRING_FIELDS = record(
    string_schema(
        "campaign_name", "adset_name", "age", "gender", "date_start", "date_stop"
    ),
    string_schema("spend", "impressions", "reach", "clicks", "attribution_setting"),
)

AD_INSIGHTS = record(
    string_schema("ad_name"), AD_RECORD_STRING_FIELDS, actions=ArrayType(AD_ACTION)
)

AD_RESPONSES = record(
    response_id=LONG, ad_name=STRING, report_day=DATE, fetched_at=TIMESTAMP, body=STRING
)

AD_EXPORTS = record(export_id=LONG, file_name=STRING, content=STRING)

ADS_STAGING = record(
    string_schema("imp_date", "campaign_name", "adset_name", "os", "age", "gender"),
    string_schema("date_start", "date_stop", *METRICS),
)

ADS_COST = record(
    record(dtstatdate=DATE),
    string_schema("campaign_name", "game_name", "os", "age", "gender"),
    impressions=AMOUNT,
    reach=AMOUNT,
    clicks=AMOUNT,
    install=AMOUNT,
    spend=AMOUNT,
)

USER_REGISTRY = record(
    record(dtstatdate=DATE, reg_date=DATE), string_schema(*USER_KEYS)
)

USER_ACTIVITY = record(USER_REGISTRY, bitmap=STRING)

INPUT_SCHEMAS = {
    "register_log": EVENT_LOG,
    "login_log": EVENT_LOG,
    "ad_list": AD_LIST,
    "ad_insights": AD_INSIGHTS,
    "ad_responses": AD_RESPONSES,
    "ad_exports": AD_EXPORTS,
    "ads_staging": ADS_STAGING,
    "budget_staging": ADS_STAGING,
    "user_registry": USER_REGISTRY,
    "user_activity": USER_ACTIVITY,
}
