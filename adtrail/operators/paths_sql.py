"""DuckDB SQL stating the conversion-path analyses over ``impressions``."""

from adtrail.operators.analysis_sql import pct_sql
from adtrail.operators.cleaning_sql import with_silver
from adtrail.operators.user_analysis_sql import describe_sql

_PATHS = """
, paths AS (
    SELECT conversion_id,
           count(*) AS touchpoints_in_path,
           count(DISTINCT campaign) AS unique_campaigns_in_path,
           count(*) FILTER (WHERE click) AS clicks_in_path,
           CAST(CASE WHEN bool_or(attribution) THEN 1 ELSE 0 END AS INTEGER) AS criteo_attributed,
           string_agg(campaign, ' -> ' ORDER BY "timestamp", impression_id) AS journey_path,
           sum(cost) AS total_path_cost,
           avg(cost_per_order_predicted) AS avg_path_cpo
    FROM silver WHERE conversion_id IS NOT NULL GROUP BY conversion_id
)
"""

CONVERSION_PATHS_SQL = with_silver(_PATHS + "SELECT * FROM paths")

CONVERSION_PATH_STATS_SQL = with_silver(_PATHS + describe_sql("paths", "touchpoints_in_path"))

SAMPLE_CONVERSION_PATHS_SQL = with_silver(
    _PATHS
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY conversion_id) AS INTEGER) AS rank,
           conversion_id, touchpoints_in_path, unique_campaigns_in_path, criteo_attributed,
           journey_path
    FROM paths
) WHERE rank <= 10
"""
)

ATTRIBUTION_BY_PATH_LENGTH_SQL = with_silver(
    _PATHS
    + f"""
, b AS (
    SELECT CASE WHEN touchpoints_in_path = 1 THEN '1' WHEN touchpoints_in_path = 2 THEN '2'
                WHEN touchpoints_in_path = 3 THEN '3' WHEN touchpoints_in_path <= 5 THEN '4-5'
                WHEN touchpoints_in_path <= 10 THEN '6-10' ELSE '10+' END AS touchpoint_bucket,
           criteo_attributed
    FROM paths
)
SELECT CAST(CASE touchpoint_bucket WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3
            WHEN '4-5' THEN 4 WHEN '6-10' THEN 5 ELSE 6 END AS INTEGER) AS rank,
       touchpoint_bucket, count(*) AS conversion_count,
       count(*) FILTER (WHERE criteo_attributed = 1) AS attributed_count,
       {pct_sql("count(*) FILTER (WHERE criteo_attributed = 1)", "count(*)")} AS attribution_rate
FROM b GROUP BY touchpoint_bucket
"""
)

_TOUCH_POSITION = f"""
, conv AS (
    SELECT *,
        row_number() OVER (PARTITION BY uid ORDER BY "timestamp", impression_id) AS pos,
        count(*) OVER (PARTITION BY uid) AS n
    FROM silver WHERE conversion_id IS NOT NULL
), labelled AS (
    SELECT CASE WHEN pos = 1 THEN 'First' WHEN pos = n THEN 'Last' ELSE 'Middle' END AS position_type,
           attribution
    FROM conv WHERE n > 1
), per AS (
    SELECT position_type, count(*) AS total_impressions,
           count(*) FILTER (WHERE attribution) AS attributed_impressions,
           {pct_sql("count(*) FILTER (WHERE attribution)", "count(*)")} AS attribution_rate
    FROM labelled GROUP BY position_type
)
"""

ATTRIBUTION_BY_TOUCH_POSITION_SQL = with_silver(
    _TOUCH_POSITION
    + """
SELECT CAST(row_number() OVER (ORDER BY attribution_rate DESC NULLS LAST, position_type) AS INTEGER)
           AS rank,
       position_type, total_impressions, attributed_impressions, attribution_rate
FROM per
"""
)

ATTRIBUTION_STYLE_VERDICT_SQL = with_silver(
    _TOUCH_POSITION
    + """
, r AS (
    SELECT max(attribution_rate) FILTER (WHERE position_type = 'First') AS first_rate,
           max(attribution_rate) FILTER (WHERE position_type = 'Last') AS last_rate
    FROM per
)
SELECT first_rate, last_rate,
       CASE WHEN last_rate > 70 THEN 'last-touch' WHEN first_rate > 70 THEN 'first-touch'
            ELSE 'other' END AS verdict
FROM r
"""
)
