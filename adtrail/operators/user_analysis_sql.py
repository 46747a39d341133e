"""DuckDB SQL stating the user-level analyses over ``impressions``."""

from adtrail.operators.analysis_sql import pct_sql
from adtrail.operators.cleaning_sql import with_silver

_USERS = """
, users AS (
    SELECT uid, count(*) AS touchpoints,
           coalesce(bool_or(conversion), false) AS converted,
           coalesce(bool_or(attribution), false) AS attributed,
           min("timestamp") AS first_impression,
           max(CASE WHEN conversion THEN conversion_timestamp END) AS conversion_time,
           count(DISTINCT campaign) AS campaigns_seen
    FROM silver GROUP BY uid
)
"""

_TTC = (
    _USERS
    + """
, ttc AS (
    SELECT uid, (conversion_time - first_impression) / 3600 AS hours_to_conversion,
           (conversion_time - first_impression) / 86400 AS days_to_conversion
    FROM users WHERE conversion_time IS NOT NULL
)
"""
)


def describe_sql(source: str, column: str, extremes: str = "BIGINT") -> str:
    return f"""
SELECT count({column}) AS "count", avg({column}) AS mean, stddev_samp({column}) AS std,
       CAST(min({column}) AS {extremes}) AS "min",
       quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
       quantile_cont({column}, 0.75) AS p75, CAST(max({column}) AS {extremes}) AS "max"
FROM {source}
"""


JOURNEY_LENGTH_STATS_SQL = with_silver(_USERS + describe_sql("users", "touchpoints"))

JOURNEY_LENGTH_BY_CONVERSION_SQL = with_silver(
    _USERS
    + """
SELECT CASE WHEN converted THEN 'Converted' ELSE 'Not Converted' END AS status,
       avg(touchpoints) AS avg_touchpoints,
       quantile_cont(touchpoints, 0.5) AS median_touchpoints,
       min(touchpoints) AS min_touchpoints, max(touchpoints) AS max_touchpoints,
       count(*) AS user_count
FROM users GROUP BY 1
"""
)

JOURNEY_LENGTH_HISTOGRAM_SQL = with_silver(
    _USERS
    + """
SELECT touchpoints, converted, count(*) AS users
FROM users WHERE touchpoints <= 20 GROUP BY touchpoints, converted
"""
)

SINGLE_VS_MULTI_TOUCH_SQL = with_silver(
    _USERS
    + f"""
, per AS (
    SELECT CASE WHEN touchpoints = 1 THEN 'Single-Touch' ELSE 'Multi-Touch' END AS journey_type,
           count(*) AS total_users,
           count(*) FILTER (WHERE converted) AS conversions,
           count(*) FILTER (WHERE attributed) AS attributed_conversions
    FROM users GROUP BY 1
)
SELECT journey_type, total_users, conversions, attributed_conversions,
       {pct_sql("conversions", "total_users")} AS conversion_rate,
       {pct_sql("attributed_conversions", "conversions")} AS attribution_rate
FROM per
"""
)

TIME_TO_CONVERSION_SQL = with_silver(_TTC + "SELECT * FROM ttc")

TIME_TO_CONVERSION_STATS_SQL = with_silver(
    _TTC
    + """
SELECT count(hours_to_conversion) AS "count", avg(hours_to_conversion) AS mean,
       stddev_samp(hours_to_conversion) AS std, min(hours_to_conversion) AS "min",
       quantile_cont(hours_to_conversion, 0.25) AS p25,
       quantile_cont(hours_to_conversion, 0.5) AS p50,
       quantile_cont(hours_to_conversion, 0.75) AS p75,
       max(hours_to_conversion) AS "max",
       quantile_cont(days_to_conversion, 0.5) AS median_days
FROM ttc
"""
)

TIME_TO_CONVERSION_HISTOGRAM_SQL = with_silver(
    _TTC
    + """
, vals AS (SELECT hours_to_conversion AS v FROM ttc WHERE hours_to_conversion BETWEEN 0 AND 168)
, guess AS (SELECT v, CAST(floor(v / (168.0 / 50)) + 1 AS BIGINT) AS g FROM vals)
, binned AS (
    SELECT least(greatest(
        g - (CASE WHEN v < (g - 1) * (168.0 / 50) THEN 1 ELSE 0 END)
          + (CASE WHEN v >= g * (168.0 / 50) THEN 1 ELSE 0 END), 1), 50) AS bin
    FROM guess
)
, counted AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b AS INTEGER) AS bin, (b - 1) * (168.0 / 50) AS bin_start, b * (168.0 / 50) AS bin_end,
       coalesce(n, 0) AS "count"
FROM range(1, 51) t(b) LEFT JOIN counted ON t.b = counted.bin
"""
)

CONVERSION_WINDOWS_SQL = with_silver(
    _TTC
    + f"""
, w AS (
    SELECT CASE WHEN hours_to_conversion <= 1 THEN '0-1 hours'
                WHEN hours_to_conversion <= 6 THEN '1-6 hours'
                WHEN hours_to_conversion <= 24 THEN '6-24 hours'
                WHEN hours_to_conversion <= 72 THEN '1-3 days'
                WHEN hours_to_conversion <= 168 THEN '3-7 days'
                ELSE '7+ days' END AS time_window
    FROM ttc
), per AS (SELECT time_window, count(*) AS conversions FROM w GROUP BY time_window)
SELECT CAST(CASE time_window WHEN '0-1 hours' THEN 1 WHEN '1-6 hours' THEN 2
            WHEN '6-24 hours' THEN 3 WHEN '1-3 days' THEN 4 WHEN '3-7 days' THEN 5 ELSE 6 END
            AS INTEGER) AS rank,
       time_window, conversions,
       {pct_sql("conversions", "(SELECT sum(conversions) FROM per)")} AS pct_of_conversions
FROM per
"""
)

CAMPAIGN_DIVERSITY_EFFECT_SQL = with_silver(
    _USERS
    + f"""
, per AS (
    SELECT CASE WHEN campaigns_seen >= 4 THEN '4+' ELSE CAST(campaigns_seen AS VARCHAR) END
               AS campaigns_seen,
           count(*) AS users, count(*) FILTER (WHERE converted) AS converters
    FROM users GROUP BY 1
)
SELECT campaigns_seen, users, converters,
       {pct_sql("converters", "users")} AS conversion_rate,
       {pct_sql("converters", "(SELECT sum(converters) FROM per)")} AS share_of_converters
FROM per
"""
)

ATTRIBUTION_READINESS_SQL = with_silver(
    _USERS
    + f"""
, conv AS (
    SELECT conversion_id, coalesce(bool_or(click), false) AS clicked
    FROM silver WHERE conversion_id IS NOT NULL GROUP BY conversion_id
), c AS (
    SELECT count(*) AS conversions, count(*) FILTER (WHERE NOT clicked) AS clickless FROM conv
), u AS (
    SELECT count(*) AS n_users, count(*) FILTER (WHERE touchpoints = 1) AS single_users,
           count(*) FILTER (WHERE converted) AS converters,
           count(*) FILTER (WHERE converted AND touchpoints = 1) AS single_converters
    FROM users
)
SELECT {pct_sql("clickless", "conversions")} AS pct_conversions_without_click,
       {pct_sql("clickless", "conversions")} > 5 AS many_clickless,
       {pct_sql("single_users", "n_users")} AS pct_single_touch_users,
       {pct_sql("single_converters", "converters")} AS pct_single_touch_converters
FROM c, u
"""
)
