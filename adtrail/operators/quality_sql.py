"""DuckDB SQL stating the quality reports, over a table ``impressions``."""

from adtrail.operators.cleaning_sql import with_silver

_REPORT_COLUMNS_SQL = """
    count(*) FILTER (WHERE uid IS NULL) AS null_uids,
    count(*) FILTER (WHERE cost < 0) AS negative_costs,
    count(*) FILTER (WHERE attribution = 1 AND cpo = -1) AS bad_attribution_records,
    count(*) AS total_rows,
    count(DISTINCT uid) AS distinct_users,
    count(DISTINCT campaign) AS distinct_campaigns,
    CAST(coalesce(sum(conversion), 0) AS BIGINT) AS total_conversions,
    CAST(coalesce(sum(attribution), 0) AS BIGINT) AS attributed_conversions,
    count(DISTINCT CASE WHEN CAST(conversion_id AS VARCHAR) <> '-1' THEN conversion_id END)
        AS distinct_conversion_ids,
    min("timestamp") AS min_timestamp,
    max("timestamp") AS max_timestamp,
    max("timestamp") - min("timestamp") AS timestamp_duration
"""

BRONZE_QUALITY_REPORT_SQL = f"SELECT {_REPORT_COLUMNS_SQL} FROM impressions"

ATTRIBUTED_SHARE_SQL = """
SELECT
    CAST(coalesce(sum(conversion), 0) AS BIGINT) AS total_conversions,
    CAST(coalesce(sum(attribution), 0) AS BIGINT) AS attributed_conversions,
    CASE WHEN coalesce(sum(conversion), 0) <> 0
         THEN coalesce(sum(attribution), 0) / sum(conversion) END AS attributed_share
FROM impressions
"""

QUALITY_REPORT_EXTENDED_SQL = f"""
SELECT
    {_REPORT_COLUMNS_SQL},
    (max("timestamp") - min("timestamp")) / 86400 AS duration_days,
    avg(cpo) FILTER (WHERE attribution = 1) AS avg_cpo_attributed,
    avg(cpo) FILTER (WHERE attribution = 0) AS avg_cpo_not_attributed,
    min(cpo) AS min_cpo,
    max(cpo) AS max_cpo
FROM impressions
"""

APPROX_QUALITY_REPORT_SQL = """
SELECT
    count(*) AS total_rows,
    CAST(count(DISTINCT uid) AS DOUBLE) AS distinct_users,
    CAST(count(DISTINCT campaign) AS DOUBLE) AS distinct_campaigns,
    CAST(count(DISTINCT CASE WHEN CAST(conversion_id AS VARCHAR) <> '-1' THEN conversion_id END)
         AS DOUBLE) AS distinct_conversion_ids
FROM impressions
"""

CONSISTENCY_CHECKS_SQL = with_silver(
    """
SELECT 'Total Records' AS check_name, CAST(count(*) AS VARCHAR) AS value FROM silver
UNION ALL SELECT 'Records with NULL uid', CAST(count(*) FILTER (WHERE uid IS NULL) AS VARCHAR) FROM silver
UNION ALL SELECT 'Records with cost = 0', CAST(count(*) FILTER (WHERE cost = 0) AS VARCHAR) FROM silver
UNION ALL SELECT 'Conversions without clicks',
    CAST(count(*) FILTER (WHERE conversion AND NOT click) AS VARCHAR) FROM silver
UNION ALL SELECT 'Attributed conversions without clicks',
    CAST(count(*) FILTER (WHERE attribution AND NOT click) AS VARCHAR) FROM silver
UNION ALL SELECT 'Conversions without conversion_id',
    CAST(count(*) FILTER (WHERE conversion AND conversion_id IS NULL) AS VARCHAR) FROM silver
UNION ALL SELECT 'Attribution without conversion',
    CAST(count(*) FILTER (WHERE attribution AND NOT conversion) AS VARCHAR) FROM silver
"""
)

LOW_VOLUME_CAMPAIGNS_SQL = with_silver(
    """
SELECT count(*) FILTER (WHERE n < 100) AS campaigns_with_under_100_impressions
FROM (SELECT campaign, count(*) AS n FROM silver GROUP BY campaign)
"""
)

MISSING_DAYS_SQL = with_silver(
    """
SELECT CAST(d.day_number AS INTEGER) AS day_number
FROM (SELECT unnest(range(0, max(day_number) + 1)) AS day_number FROM silver) d
WHERE d.day_number IS NOT NULL
  AND d.day_number NOT IN (SELECT day_number FROM silver WHERE day_number IS NOT NULL)
"""
)

CONVERSION_INTEGRITY_SQL = """
WITH r AS (
    SELECT CAST(conversion_id AS VARCHAR) AS cid, uid, "timestamp", conversion_timestamp
    FROM impressions
    WHERE conversion_id IS NOT NULL AND CAST(conversion_id AS VARCHAR) <> '-1'
), per_id AS (
    SELECT cid,
           count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS n_users,
           count(DISTINCT conversion_timestamp) AS n_times
    FROM r GROUP BY cid
)
SELECT
    (SELECT count(*) FROM r WHERE conversion_timestamp >= 0
        AND conversion_timestamp < "timestamp") AS converted_before_impression,
    (SELECT count(*) FROM r WHERE conversion_timestamp - "timestamp" > 2592000)
        AS converted_after_30_days,
    (SELECT count(*) FROM per_id WHERE n_users > 1) AS ids_with_several_users,
    (SELECT count(*) FROM per_id WHERE n_times > 1) AS ids_with_several_times
"""

HEAVY_USERS_SQL = with_silver(
    """
, per AS (
    SELECT uid, count(*) AS impressions,
           count(*) FILTER (WHERE click) AS clicks,
           count(*) FILTER (WHERE conversion) AS conversions,
           count(DISTINCT day_number) AS days_active
    FROM silver GROUP BY uid
), total AS (SELECT count(*) AS n FROM silver)
SELECT uid, impressions, CAST(impressions AS DOUBLE) / n AS share_of_impressions,
       clicks, conversions, days_active
FROM per, total
WHERE impressions > 0.005 * n
"""
)
