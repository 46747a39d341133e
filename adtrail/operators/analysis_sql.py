"""DuckDB SQL stating the cost, campaign and time analyses over ``impressions``."""

from adtrail.operators.cleaning_sql import with_silver


def pct_sql(num: str, den: str) -> str:
    """100 * num / den as DOUBLE, NULL on a zero denominator."""
    return f"(CASE WHEN ({den}) <> 0 THEN 100 * CAST(({num}) AS DOUBLE) / ({den}) END)"


def ratio_sql(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN CAST(({num}) AS DOUBLE) / ({den}) END)"


def corr_sql(x: str, y: str) -> str:
    """Pearson correlation over complete pairs; NULL when undefined."""
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    xx, yy = f"CASE WHEN {both} THEN ({x}) END", f"CASE WHEN {both} THEN ({y}) END"
    return (
        f"(CASE WHEN count({xx}) >= 2 AND stddev_pop({xx}) > 0 AND stddev_pop({yy}) > 0 "
        f"THEN covar_pop({xx}, {yy}) / (stddev_pop({xx}) * stddev_pop({yy})) END)"
    )


def histogram_sql(values: str, bins: int) -> str:
    """Equal-width bins over a query ``values`` with one DOUBLE column ``v``."""
    return f"""
, vals AS (SELECT v FROM ({values}) WHERE v IS NOT NULL)
, rng AS (
    SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {bins} AS w
    FROM vals HAVING count(*) > 0
)
, guess AS (
    SELECT v, lo, w, CAST(floor((v - lo) / w) + 1 AS BIGINT) AS g FROM vals, rng WHERE w > 0
)
, binned AS (
    SELECT least(greatest(
        g - (CASE WHEN v < lo + (g - 1) * w THEN 1 ELSE 0 END)
          + (CASE WHEN v >= lo + g * w THEN 1 ELSE 0 END), 1), {bins}) AS bin
    FROM guess
    UNION ALL
    SELECT 1 AS bin FROM vals, rng WHERE w = 0
)
, counted AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
, grid AS (
    SELECT CAST(b AS INTEGER) AS bin, lo, w
    FROM rng, range(1, CASE WHEN w > 0 THEN {bins} ELSE 1 END + 1) t(b)
)
SELECT grid.bin, lo + (grid.bin - 1) * w AS bin_start, lo + grid.bin * w AS bin_end,
       coalesce(n, 0) AS "count"
FROM grid LEFT JOIN counted ON grid.bin = counted.bin
"""


CPO = "cost_per_order_predicted"

CPO_BY_ROW_TYPE_SQL = with_silver(
    f"""
, t AS (
    SELECT *, CASE WHEN attribution THEN 'Attributed (Actual CPO)'
                   WHEN conversion THEN 'Converted but Not Attributed'
                   ELSE 'No Conversion' END AS row_type
    FROM silver
)
SELECT
    CAST(CASE row_type WHEN 'Attributed (Actual CPO)' THEN 1
                       WHEN 'Converted but Not Attributed' THEN 2 ELSE 3 END AS INTEGER) AS rank,
    row_type,
    count(*) AS row_count,
    avg(cost_per_order_actual) AS avg_actual_cpo,
    avg({CPO}) AS avg_predicted_cpo,
    min({CPO}) AS min_cpo,
    max({CPO}) AS max_cpo,
    stddev_samp({CPO}) AS stddev_cpo
FROM t GROUP BY row_type
"""
)

CPA_VS_CPO_SQL = with_silver(
    f"""
SELECT
    {ratio_sql("sum(cost)", "count(*) FILTER (WHERE attribution)")} AS actual_cpa_from_cost,
    avg(cost_per_order_actual) FILTER (WHERE attribution) AS avg_cpo_for_attributed
FROM silver
"""
)

DATASET_OVERVIEW_SQL = with_silver(
    """
SELECT
    count(*) AS total_impressions,
    count(DISTINCT uid) AS unique_users,
    count(DISTINCT campaign) AS unique_campaigns,
    min("timestamp") AS min_timestamp,
    max("timestamp") AS max_timestamp,
    (max("timestamp") - min("timestamp")) / 86400 AS duration_days,
    max(day_number) AS max_day_number,
    count(*) FILTER (WHERE click) AS total_clicks,
    count(*) FILTER (WHERE conversion) AS total_conversions,
    count(*) FILTER (WHERE attribution) AS attributed_conversions,
    count(DISTINCT conversion_id) AS unique_conversion_ids
FROM silver
"""
)

DAILY_VOLUME_SQL = with_silver(
    """
SELECT day_number, count(*) AS impressions,
       count(*) FILTER (WHERE conversion) AS conversions,
       count(*) FILTER (WHERE attribution) AS attributed_conversions
FROM silver GROUP BY day_number
"""
)

CPO_STATS_SQL = with_silver(
    f"""
SELECT
    count({CPO}) AS total_records,
    avg({CPO}) AS avg_cpo,
    quantile_cont({CPO}, 0.5) AS median_cpo,
    stddev_samp({CPO}) AS stddev_cpo,
    min({CPO}) AS min_cpo,
    max({CPO}) AS max_cpo,
    quantile_cont({CPO}, 0.25) AS p25_cpo,
    quantile_cont({CPO}, 0.75) AS p75_cpo
FROM silver
"""
)

CPO_HISTOGRAM_SQL = with_silver(
    histogram_sql(f"SELECT CAST({CPO} AS DOUBLE) AS v FROM silver WHERE {CPO} < 0.6", 100)
)

_CAMPAIGN_CPO = f"""
, per AS (
    SELECT campaign, count(*) AS impressions, avg({CPO}) AS avg_cpo,
           stddev_samp({CPO}) AS stddev_cpo, min({CPO}) AS min_cpo, max({CPO}) AS max_cpo
    FROM silver GROUP BY campaign HAVING count(*) > 100
)
, ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY stddev_cpo DESC NULLS LAST, campaign) AS INTEGER) AS rank,
           campaign, impressions, avg_cpo, stddev_cpo, min_cpo, max_cpo, max_cpo - min_cpo AS cpo_range
    FROM per
)
"""

CPO_BY_CAMPAIGN_SQL = with_silver(_CAMPAIGN_CPO + "SELECT * FROM ranked WHERE rank <= 20")

CPO_VARIABILITY_VERDICT_SQL = with_silver(
    _CAMPAIGN_CPO
    + """
SELECT count(*) AS campaigns_checked,
       count(*) FILTER (WHERE stddev_cpo > 0.01) AS high_variance_campaigns,
       CASE WHEN count(*) FILTER (WHERE stddev_cpo > 0.01) > count(*) / 2
            THEN 'impression-level' ELSE 'campaign-level' END AS verdict
FROM ranked WHERE rank <= 20
"""
)

CPO_BY_OUTCOME_SQL = with_silver(
    f"""
, t AS (
    SELECT *, CASE WHEN conversion AND attribution THEN 'Attributed Conversion'
                   WHEN conversion AND NOT attribution THEN 'Non-Attributed Conversion'
                   WHEN NOT conversion AND click THEN 'Click, No Conversion'
                   ELSE 'No Click, No Conversion' END AS outcome_type
    FROM silver
), per AS (
    SELECT outcome_type, count(*) AS "count", avg({CPO}) AS avg_cpo,
           quantile_cont({CPO}, 0.5) AS median_cpo, avg(cost) AS avg_cost
    FROM t GROUP BY outcome_type
)
SELECT CAST(row_number() OVER (ORDER BY avg_cpo DESC NULLS LAST, outcome_type) AS INTEGER) AS rank,
       outcome_type, "count", avg_cpo, median_cpo, avg_cost
FROM per
"""
)

OUTCOME_CORRELATIONS_SQL = with_silver(
    f"""
SELECT
    {corr_sql(CPO, "CAST(CAST(conversion AS INTEGER) AS DOUBLE)")} AS cpo_conversion_corr,
    {corr_sql(CPO, "CAST(CAST(attribution AS INTEGER) AS DOUBLE)")} AS cpo_attribution_corr,
    {corr_sql(CPO, "CAST(CAST(click AS INTEGER) AS DOUBLE)")} AS cpo_click_corr,
    {corr_sql("cost", "CAST(CAST(conversion AS INTEGER) AS DOUBLE)")} AS cost_conversion_corr,
    {corr_sql("cost", "CAST(CAST(attribution AS INTEGER) AS DOUBLE)")} AS cost_attribution_corr
FROM silver
"""
)

CPO_CPA_GAP_SQL = with_silver(
    f"""
, one AS (
    SELECT sum(cost) AS total_spend,
           count(*) FILTER (WHERE attribution) AS attributed_conversions,
           avg({CPO}) FILTER (WHERE attribution) AS avg_predicted_cpo_for_attributed,
           avg({CPO}) AS overall_avg_cpo
    FROM silver
), two AS (
    SELECT *, {ratio_sql("total_spend", "attributed_conversions")} AS actual_cpa FROM one
), three AS (
    SELECT *, CASE WHEN actual_cpa <> 0
                   THEN 100 * (avg_predicted_cpo_for_attributed - actual_cpa) / actual_cpa END AS gap
    FROM two
)
SELECT total_spend, attributed_conversions, actual_cpa, avg_predicted_cpo_for_attributed,
       overall_avg_cpo, gap AS predicted_vs_actual_cpo_gap_pct,
       CASE WHEN gap > 0 THEN 'conservative' WHEN gap <= 0 THEN 'aggressive' END AS verdict
FROM three
"""
)

_CAMPAIGN_METRICS = f"""
, cm AS (
    SELECT campaign, count(*) AS impressions,
           count(*) FILTER (WHERE click) AS clicks,
           count(*) FILTER (WHERE conversion) AS conversions,
           count(*) FILTER (WHERE attribution) AS attributed_conversions,
           sum(cost) AS total_cost, avg({CPO}) AS avg_cpo
    FROM silver GROUP BY campaign
), cmr AS (
    SELECT *, {pct_sql("clicks", "impressions")} AS ctr,
              {pct_sql("conversions", "impressions")} AS cvr,
              {pct_sql("attributed_conversions", "conversions")} AS attribution_rate,
              {ratio_sql("total_cost", "attributed_conversions")} AS cpa
    FROM cm
)
"""

CAMPAIGN_PERFORMANCE_SQL = with_silver(
    _CAMPAIGN_METRICS
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY attributed_conversions DESC, campaign) AS INTEGER) AS rank,
           campaign, impressions, clicks, conversions, attributed_conversions, total_cost, avg_cpo,
           ctr, cvr, attribution_rate, cpa
    FROM cmr WHERE impressions > 1000
) WHERE rank <= 20
"""
)

_COST_EFFICIENCY = f"""
, ce AS (
    SELECT campaign, count(*) AS impressions,
           count(*) FILTER (WHERE attribution) AS attributed_conversions,
           sum(cost) AS total_cost, avg({CPO}) AS avg_cpo, avg(cost) AS avg_impression_cost
    FROM silver GROUP BY campaign
    HAVING count(*) FILTER (WHERE attribution) >= 10
), ce2 AS (
    SELECT *, {ratio_sql("total_cost", "attributed_conversions")} AS cpa FROM ce
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY cpa NULLS LAST, campaign) AS INTEGER) AS rank,
           campaign, impressions, attributed_conversions, total_cost, cpa, avg_cpo,
           avg_impression_cost, avg_cpo - cpa AS cpo_cpa_diff
    FROM ce2
)
"""

COST_EFFICIENCY_SQL = with_silver(_COST_EFFICIENCY + "SELECT * FROM ranked WHERE rank <= 30")

CPA_HISTOGRAM_SQL = with_silver(
    _COST_EFFICIENCY + histogram_sql("SELECT cpa AS v FROM ranked WHERE rank <= 30", 50)
)

HOURLY_PERFORMANCE_SQL = with_silver(
    f"""
SELECT hour_of_day, time_period, count(*) AS impressions,
       count(*) FILTER (WHERE click) AS clicks,
       count(*) FILTER (WHERE conversion) AS conversions,
       count(*) FILTER (WHERE attribution) AS attributed_conversions,
       {pct_sql("count(*) FILTER (WHERE click)", "count(*)")} AS ctr,
       {pct_sql("count(*) FILTER (WHERE conversion)", "count(*)")} AS cvr,
       avg(cost) AS avg_cost, avg({CPO}) AS avg_cpo
FROM silver GROUP BY hour_of_day, time_period
"""
)

DAILY_PERFORMANCE_SQL = with_silver(
    f"""
SELECT day_number, count(*) AS impressions,
       count(*) FILTER (WHERE conversion) AS conversions,
       count(*) FILTER (WHERE attribution) AS attributed_conversions,
       {pct_sql("count(*) FILTER (WHERE conversion)", "count(*)")} AS cvr,
       sum(cost) AS daily_spend
FROM silver GROUP BY day_number
"""
)

TOP_CONVERTING_CAMPAIGNS_SQL = with_silver(
    f"""
, per AS (
    SELECT campaign, count(*) AS impressions, count(*) FILTER (WHERE conversion) AS conversions
    FROM silver GROUP BY campaign
), r AS (
    SELECT *, {pct_sql("conversions", "impressions")} AS cvr FROM per
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY cvr DESC NULLS LAST, impressions DESC, campaign)
                AS INTEGER) AS rank,
           campaign, impressions, conversions, cvr
    FROM r
) WHERE rank <= 20
"""
)

CAMPAIGN_SPEND_OUTLIERS_SQL = with_silver(
    """
, per AS (
    SELECT campaign, count(*) AS impressions, sum(cost) AS total_spend,
           CASE WHEN count(*) <> 0 THEN 1000 * sum(cost) / count(*) END AS cpm
    FROM silver GROUP BY campaign
), lim AS (
    SELECT quantile_cont(total_spend, 0.5) AS med,
           quantile_cont(cpm, 0.25) AS q1, quantile_cont(cpm, 0.75) AS q3
    FROM per
)
SELECT campaign, impressions, total_spend, cpm,
       CASE WHEN total_spend > med THEN 'high' ELSE 'low' END AS spend_level,
       cpm > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM per, lim
"""
)

SPEND_ELASTICITY_SQL = with_silver(
    """
, daily AS (
    SELECT campaign, day_number, sum(cost) AS spend, count(*) FILTER (WHERE conversion) AS conv
    FROM silver GROUP BY campaign, day_number
), pts AS (
    SELECT campaign,
           CASE WHEN spend > 0 AND conv > 0 THEN ln(spend) END AS x,
           CASE WHEN spend > 0 AND conv > 0 THEN ln(conv) END AS y,
           spend > 0 AND conv > 0 AS used
    FROM daily
), per AS (
    SELECT campaign, count(*) FILTER (WHERE used) AS days_used,
           covar_pop(x, y) AS c, var_pop(x) AS v
    FROM pts GROUP BY campaign
), s AS (
    SELECT campaign, days_used, CASE WHEN days_used >= 2 AND v > 0 THEN c / v END AS elasticity
    FROM per
)
SELECT campaign, days_used, elasticity, elasticity < 1 AS diminishing_returns FROM s
"""
)

UNIT_COSTS_SQL = with_silver(
    f"""
, per AS (
    SELECT campaign, sum(cost) AS total_cost, count(*) FILTER (WHERE click) AS clicks,
           count(*) FILTER (WHERE attribution) AS attributed_conversions
    FROM silver GROUP BY ROLLUP (campaign)
)
SELECT campaign, total_cost, clicks, attributed_conversions,
       {ratio_sql("total_cost", "clicks")} AS cpc,
       {ratio_sql("total_cost", "attributed_conversions")} AS cpa
FROM per
"""
)

WEEKDAY_EFFECT_SQL = with_silver(
    f"""
SELECT CAST(day_number % 7 AS INTEGER) AS day_of_cycle, count(*) AS impressions,
       count(*) FILTER (WHERE conversion) AS conversions,
       {pct_sql("count(*) FILTER (WHERE conversion)", "count(*)")} AS cvr,
       CAST(NULL AS BOOLEAN) AS is_weekend
FROM silver GROUP BY day_number % 7
"""
)

ATTRIBUTION_BASELINE_SQL = with_silver(
    f"""
SELECT
    count(*) FILTER (WHERE conversion) AS total_conversions,
    count(*) FILTER (WHERE attribution) AS attributed_conversions,
    {pct_sql("count(*) FILTER (WHERE attribution)", "count(*) FILTER (WHERE conversion)")}
        AS overall_attribution_rate,
    count(*) FILTER (WHERE click AND conversion) AS conversions_with_click,
    count(*) FILTER (WHERE click AND attribution) AS attributed_with_click,
    count(*) FILTER (WHERE NOT click AND conversion) AS conversions_without_click,
    count(*) FILTER (WHERE NOT click AND attribution) AS attributed_without_click
FROM silver
"""
)

CAMPAIGN_ATTRIBUTION_SQL = with_silver(
    _CAMPAIGN_METRICS
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY attribution_rate DESC NULLS LAST, campaign) AS INTEGER)
               AS rank,
           campaign, impressions, conversions, attributed_conversions, attribution_rate, ctr
    FROM cmr WHERE conversions >= 10
) WHERE rank <= 20
"""
)

ATTRIBUTION_BY_CLICK_POSITION_SQL = with_silver(
    f"""
, t AS (
    SELECT *, CASE WHEN click_pos IS NULL THEN 'No Click'
                   WHEN click_pos = 0 THEN 'First Click'
                   WHEN click_pos = 1 THEN 'Second Click'
                   WHEN click_pos <= 3 THEN '3rd-4th Click'
                   ELSE '5+ Clicks' END AS click_position
    FROM silver
)
SELECT
    CAST(CASE click_position WHEN 'No Click' THEN 1 WHEN 'First Click' THEN 2
         WHEN 'Second Click' THEN 3 WHEN '3rd-4th Click' THEN 4 ELSE 5 END AS INTEGER) AS rank,
    click_position,
    count(*) AS impression_count,
    count(*) FILTER (WHERE conversion) AS conversions,
    count(*) FILTER (WHERE attribution) AS attributed_conversions,
    {pct_sql("count(*) FILTER (WHERE attribution)", "count(*) FILTER (WHERE conversion)")}
        AS attribution_rate
FROM t GROUP BY click_position
"""
)
