"""DuckDB SQL that states query results for the tests.

Queries on silver read the silver layer as a table ``silver_layer``; others
read ``impressions``.
"""


def with_silver(body: str) -> str:
    """Prefix a query with the rows of the silver layer as CTE ``silver``."""
    return f"WITH silver AS (FROM silver_layer)\n{body}"


FLOOR_TIME_BUCKETS_SQL = with_silver(
    """
SELECT
    impression_id,
    CAST(floor("timestamp" / 86400) AS INTEGER) AS day_number,
    CAST(floor(("timestamp" % 86400) / 3600) AS INTEGER) AS hour_of_day,
    CASE
        WHEN floor(("timestamp" % 86400) / 3600) BETWEEN 6 AND 11 THEN 'morning'
        WHEN floor(("timestamp" % 86400) / 3600) BETWEEN 12 AND 17 THEN 'afternoon'
        WHEN floor(("timestamp" % 86400) / 3600) BETWEEN 18 AND 22 THEN 'evening'
        ELSE 'night'
    END AS time_period
FROM silver
"""
)

DEDUPLICATED_IMPRESSIONS_SQL = """
SELECT
    min(impression_id) AS impression_id,
    "timestamp", uid, campaign, conversion, conversion_timestamp, conversion_id,
    attribution, click, click_pos, click_nb, cost, cpo, time_since_last_click,
    cat1, cat2, cat3, cat4, cat5, cat6, cat7, cat8, cat9
FROM impressions
GROUP BY ALL
"""
