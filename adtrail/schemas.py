"""Column lists and Spark schemas of every layer.

The raw log has 22 columns; bronze prepends a dense row id; silver is the
cleaned, typed 27-column table that every analysis reads.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CAT_COLUMNS = [f"cat{i}" for i in range(1, 10)]

# The 22 raw columns of the delivered log, in file order, with their types.
RAW_FIELDS = [
    ("timestamp", LongType()),
    ("uid", StringType()),
    ("campaign", StringType()),
    ("conversion", IntegerType()),
    ("conversion_timestamp", LongType()),
    ("conversion_id", StringType()),
    ("attribution", IntegerType()),
    ("click", IntegerType()),
    ("click_pos", IntegerType()),
    ("click_nb", IntegerType()),
    ("cost", DoubleType()),
    ("cpo", DoubleType()),
    ("time_since_last_click", LongType()),
] + [(c, StringType()) for c in CAT_COLUMNS]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FIELDS])

BRONZE_SCHEMA = StructType(
    [StructField("impression_id", LongType(), True)] + list(RAW_SCHEMA.fields)
)
BRONZE_COLUMNS = ["impression_id"] + RAW_COLUMNS

# The header line every delivered data file must carry.
RAW_HEADER = "\t".join(RAW_COLUMNS)

SILVER_COLUMNS = [
    "impression_id",
    "timestamp",
    "day_number",
    "hour_of_day",
    "uid",
    "campaign",
    "click",
    "conversion",
    "conversion_timestamp",
    "conversion_id",
    "attribution",
    "click_pos",
    "click_nb",
    "cost",
    "cost_per_order_actual",
    "cost_per_order_predicted",
    "time_since_last_click",
    "time_period",
] + CAT_COLUMNS

USER_JOURNEY_COLUMNS = [
    "uid",
    "first_touch_day",
    "last_touch_day",
    "journey_length_days",
    "first_timestamp",
    "conversion_timestamp",
    "time_to_conversion_seconds",
    "total_impressions",
    "total_clicks",
    "total_cost",
    "converted",
    "criteo_attributed",
    "actual_cpo_sum",
    "avg_predicted_cpo",
    "total_clicks_before_conversion",
    "campaign_sequence",
    "click_sequence",
    "time_gaps_seconds",
    "conversion_ids",
    "unique_campaigns",
    "first_touch_campaign",
    "last_touch_campaign",
    "cross_channel_journey",
    "avg_days_between_touches",
    "user_acquisition_cost",
]

# Silver columns carried into the touchpoints table, then the derived ones.
TOUCHPOINT_BASE_COLUMNS = [
    "impression_id",
    "uid",
    "timestamp",
    "day_number",
    "hour_of_day",
    "campaign",
    "click",
    "conversion",
    "conversion_id",
    "attribution",
    "cost",
    "cost_per_order_actual",
    "cost_per_order_predicted",
    "click_pos",
    "click_nb",
    "time_since_last_click",
    "time_period",
]

TOUCHPOINT_COLUMNS = TOUCHPOINT_BASE_COLUMNS + [
    "touchpoint_position",
    "is_first_touch",
    "is_last_touch",
    "total_journey_length",
    "days_since_first_touch",
    "days_until_conversion",
    "position_normalized",
    "is_repeat_campaign",
    "campaign_exposure_count",
    "cross_channel_flag",
    "user_has_criteo_attribution",
    "is_converting_click",
    "is_first_click_in_sequence",
]

QUALITY_REPORT_COLUMNS = [
    "null_uids",
    "negative_costs",
    "bad_attribution_records",
    "total_rows",
    "distinct_users",
    "distinct_campaigns",
    "total_conversions",
    "attributed_conversions",
    "distinct_conversion_ids",
    "min_timestamp",
    "max_timestamp",
    "timestamp_duration",
]

CREDIT_COLUMNS = ["model", "journey_id", "impression_id", "campaign", "credit"]

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
