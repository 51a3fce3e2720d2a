"""Schemas, partitioning and formats of the tables maintained by the batch jobs."""

from playledger import schemas
from playledger.schemas import (
    AMOUNT,
    BINARY,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    record,
    string_schema,
)
from playledger.sources.tables import TableLayout

# CSV options that round-trip any string unchanged, except that '' is read back as null.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DAY_PARTITION_COLUMNS = ("day",)
SNAPSHOT_PARTITION_COLUMNS = ("dtstatdate",)

ADS_STAGING = TableLayout(
    "ads_staging", schemas.ADS_STAGING, DAY_PARTITION_COLUMNS, day_text="imp_date"
)
ADS_COST = TableLayout("ads_cost", schemas.ADS_COST, SNAPSHOT_PARTITION_COLUMNS)
USER_REGISTRY = TableLayout(
    "user_registry", schemas.USER_REGISTRY, SNAPSHOT_PARTITION_COLUMNS, regroup=False
)
USER_ACTIVITY = TableLayout(
    "user_activity", schemas.USER_ACTIVITY, SNAPSHOT_PARTITION_COLUMNS, regroup=False
)

REGISTRY_HISTORY = TableLayout(
    "registry_history",
    record(
        string_schema(*schemas.USER_KEYS),
        reg_date=DATE,
        valid_from=DATE,
        valid_to=DATE,
        copies=LONG,
    ),
    ("valid_to",),
)
ARCHIVED_DAYS = TableLayout(
    "registry_history_days", record(row_count=LONG, day=DATE), DAY_PARTITION_COLUMNS
)
AD_REPORTS = TableLayout(
    "ad_reports",
    record(schemas.AD_INSIGHTS, response_id=LONG),
    DAY_PARTITION_COLUMNS,
    day_text="date_start",
)
EVENTS = TableLayout(
    "events",
    record(
        string_schema("log_name", "game_name"),
        event_time=TIMESTAMP,
        event_day=DATE,
        uid=STRING,
        os=STRING,
        received_at=TIMESTAMP,
    ),
    ("event_day",),
)
ACTIVE_ACCOUNTS = TableLayout(
    "active_accounts",
    record(game_name=STRING, day=DATE, uid=STRING, logins=LONG),
    DAY_PARTITION_COLUMNS,
)
USER_SKETCHES = TableLayout(
    "user_sketches",
    record(game_name=STRING, day=DATE, sketch=BINARY),
    DAY_PARTITION_COLUMNS,
)
CAMPAIGN_KPIS = TableLayout(
    "campaign_kpis",
    record(
        record(day=DATE),
        string_schema("campaign_name", "os", "game_name"),
        record(spend=AMOUNT, impressions=AMOUNT, clicks=AMOUNT, installs=AMOUNT),
        record(ctr=DOUBLE, cpm=DOUBLE, cpi=DOUBLE),
    ),
    DAY_PARTITION_COLUMNS,
)

STAGING_REVIEW = TableLayout(
    "ads_staging_review",
    schemas.ADS_STAGING,
    DAY_PARTITION_COLUMNS,
    day_text="imp_date",
    format="csv",
    options=LOSSLESS_CSV,
)
LAPSED_AUDIENCES = TableLayout(
    "lapsed_audiences",
    record(
        string_schema(*schemas.ACCOUNT_KEYS),
        active_days=INT,
        last_active=DATE,
        days_away=INT,
        game=STRING,
    ),
    ("game",),
    format="csv",
    options=LOSSLESS_CSV,
)

# Quarantine tables store rejected rows with their rejection reason.
REJECTED_REPORTS = TableLayout(
    "rejected_ad_reports",
    record(schemas.AD_LIST, schemas.ADS_STAGING, reason=STRING),
    DAY_PARTITION_COLUMNS,
    day_text="imp_date",
)
REVIEW_REJECTS = TableLayout(
    "ads_staging_review_rejects",
    REJECTED_REPORTS.schema,
    DAY_PARTITION_COLUMNS,
    day_text="imp_date",
)
REJECTED_STAGING = TableLayout(
    "rejected_staging",
    record(schemas.ADS_STAGING, reason=STRING),
    DAY_PARTITION_COLUMNS,
    day_text="imp_date",
)
REJECTED_RESPONSES = TableLayout(
    "rejected_ad_responses", record(schemas.AD_RESPONSES, reason=STRING), ("reason",)
)
REJECTED_EXPORTS = TableLayout(
    "rejected_ad_exports",
    record(
        record(export_id=LONG, file_name=STRING, position=INT),
        schemas.ADS_STAGING,
        reason=STRING,
    ),
    ("reason",),
)
REJECTED_EVENTS = TableLayout(
    "rejected_events",
    record(string_schema("log_name"), schemas.EVENT_LOG, reason=STRING, day=DATE),
    DAY_PARTITION_COLUMNS,
)
REJECTED_ACTIVITY = TableLayout(
    "rejected_activity",
    record(schemas.USER_ACTIVITY, reason=STRING),
    SNAPSHOT_PARTITION_COLUMNS,
)
UNRESTORED_ACTIVITY = TableLayout(
    "unrestored_activity",
    record(schemas.USER_ACTIVITY, reason=STRING, day=DATE),
    DAY_PARTITION_COLUMNS,
)
