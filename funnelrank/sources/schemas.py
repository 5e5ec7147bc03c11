"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

VISITOR_ID_COLUMN = "fullvisitorid"

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

# Stored types that the Parquet reader converts losslessly to each expected type.
_COMPATIBLE_TYPES = {LONG: IntegralType, DOUBLE: FloatType, TIMESTAMP: TimestampType}


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has an incompatible type."""


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SESSIONS_SCHEMA = struct(
    fullvisitorid=STRING,
    visitid=LONG,
    visitstarttime=LONG,
    session_date=DATE,
    account_id=LONG,
    totals=struct(
        pageviews=LONG,
        timeonsite=LONG,
        transactions=LONG,
        bounces=LONG,
        transactionrevenue=LONG,
    ),
    device=struct(devicecategory=STRING),
    trafficsource=struct(source=STRING, medium=STRING, keyword=STRING, gclid=STRING),
    hits=ArrayType(
        struct(
            hitnumber=LONG,
            time=LONG,
            page=struct(pagepath=STRING),
            ecommerceaction=struct(action_type=STRING),
            product=ArrayType(struct(productsku=STRING)),
        )
    ),
    exported_at=TIMESTAMP,
)

# Session tables built by this library have an extra hit offset column, which is null for single-row sessions. For a
# session split across rows, it holds the number of hits in the preceding rows, and only the first row has the totals.
HITS_BEFORE_COLUMN = "hits_before"
BUILT_SESSIONS_SCHEMA = StructType(
    [*SESSIONS_SCHEMA, StructField(HITS_BEFORE_COLUMN, LONG)]
)

EVENTS_SCHEMA = struct(
    user_pseudo_id=STRING,
    account_id=LONG,
    event_timestamp=TIMESTAMP,
    event_name=STRING,
    event_params=ArrayType(
        struct(key=STRING, value=struct(string_value=STRING, int_value=LONG))
    ),
    event_items=ArrayType(struct(item_id=STRING)),
    revenue_micros=LONG,
    device_category=STRING,
    received_at=TIMESTAMP,
)

# One scored visitor. Field names match the spelling in the JSON lead files.
LEAD_SCHEMA = struct(
    fullVisitorId=STRING,
    session_count=LONG,
    total_pageviews=LONG,
    total_minutes_on_site=DOUBLE,
    unique_products_viewed=LONG,
    product_detail_views=LONG,
    add_to_cart_events=LONG,
    checkout_initiations=LONG,
    raw_score=DOUBLE,
    propensity_score=DOUBLE,
    score_decile=LONG,
    activation_tier=STRING,
    last_visit_unixts=LONG,
)
LEAD_COLUMNS = tuple(name.lower() for name in LEAD_SCHEMA.names)

SCORED_LEADS_SCHEMA = struct(
    batch_id=LONG,
    account_id=LONG,
    run_at=TIMESTAMP,
    **{field.name.lower(): field.dataType for field in LEAD_SCHEMA},
)

LEAD_FILES_SCHEMA = struct(file_name=STRING, content=STRING)

CONTACTS_SCHEMA = struct(
    record_id=LONG,
    fullvisitorid=STRING,
    email=STRING,
    phone=STRING,
    updated_at=TIMESTAMP,
)

NATIVE_CONVERSIONS_SCHEMA = struct(
    conversion_id=LONG,
    account_id=LONG,
    fullvisitorid=STRING,
    gclid=STRING,
    conversion_name=STRING,
    conversion_time=TIMESTAMP,
    value_micros=LONG,
)

UPLOAD_LOG_SCHEMA = struct(
    upload_id=LONG,
    account_id=LONG,
    sent_at=TIMESTAMP,
    run_mode=STRING,
    click_id=STRING,
    conversion_name=STRING,
    conversion_time=TIMESTAMP,
    conversion_value=STRING,
    conversion_currency=STRING,
    status=STRING,
    attempts=LONG,
    error_text=STRING,
)

KEYWORD_COSTS_SCHEMA = struct(
    campaign_id=LONG,
    account_id=LONG,
    report_date=DATE,
    keyword=STRING,
    impressions=LONG,
    ad_clicks=LONG,
    cost_micros=LONG,
    conversions=LONG,
    experiment_arm=STRING,
)

ROLLOUT_UPLOADS_SCHEMA = struct(
    upload_id=LONG,
    account_id=LONG,
    sent_at=TIMESTAMP,
    run_mode=STRING,
    uploaded_rows=LONG,
    failed_rows=LONG,
)

ROLLOUT_KEYWORD_COSTS_SCHEMA = struct(
    campaign_id=LONG,
    account_id=LONG,
    report_date=DATE,
    keyword=STRING,
    ad_clicks=LONG,
    cost_micros=LONG,
    conversions=LONG,
    revenue_micros=LONG,
)

ACCOUNTS_SCHEMA = struct(
    account_id=LONG,
    account_slug=STRING,
    vertical=STRING,
    conversion_action=STRING,
    conversion_currency=STRING,
    value_multiplier=DOUBLE,
    minimum_tier=STRING,
    lookback_days=LONG,
    tier_1_min_share_pct=DOUBLE,
    tier_1_max_share_pct=DOUBLE,
    target_roas=DOUBLE,
)

SCORE_SETTINGS_SCHEMA = struct(
    setting_id=LONG,
    applies_to=STRING,
    target_name=STRING,
    account_id=LONG,
    feature=STRING,
    weight=DOUBLE,
    cap=LONG,
)

TABLE_SCHEMAS = {
    "web_sessions": SESSIONS_SCHEMA,
    "tag_events": EVENTS_SCHEMA,
    "scored_leads": SCORED_LEADS_SCHEMA,
    "lead_files": LEAD_FILES_SCHEMA,
    "crm_contacts": CONTACTS_SCHEMA,
    "native_conversions": NATIVE_CONVERSIONS_SCHEMA,
    "upload_log": UPLOAD_LOG_SCHEMA,
    "keyword_costs": KEYWORD_COSTS_SCHEMA,
    "ad_accounts": ACCOUNTS_SCHEMA,
    "score_settings": SCORE_SETTINGS_SCHEMA,
    "rollout_uploads": ROLLOUT_UPLOADS_SCHEMA,
    "rollout_keyword_costs": ROLLOUT_KEYWORD_COSTS_SCHEMA,
}


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns in ``actual``, including nested fields.

    Names are matched case-insensitively and extra columns are allowed. Without this check, Spark would read a
    missing column as nulls, and every visitor would silently score 0 on it.
    """
    mismatches = _find_schema_mismatches(actual, expected, "")
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def _find_schema_mismatches(
    actual: DataType | None, expected: DataType, path: str
) -> list[str]:
    if actual is None:
        return [f"column {path} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            mismatches += _find_schema_mismatches(
                actual_types.get(field.name.lower()), field.dataType, field_path
            )
        return mismatches
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(actual.elementType, expected.elementType, path)
    if actual == expected or isinstance(actual, _COMPATIBLE_TYPES.get(expected, ())):
        return []
    return [f"column {path} is {actual.simpleString()}, not {expected.simpleString()}"]
