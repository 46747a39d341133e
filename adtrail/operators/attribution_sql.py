"""DuckDB SQL stating the attribution models and reports over ``impressions``.

The SQL ranks touches with windows (the plain statement of each model);
the Spark code reaches the same credit through aggregates and one join.
"""

from adtrail.operators.analysis_sql import pct_sql, ratio_sql
from adtrail.operators.cleaning_sql import with_silver


def _credit_sql(touches: str) -> str:
    """All four models' credit rows over a CTE body ``touches`` that has
    journey_id, impression_id, campaign, "timestamp", click, attribution."""
    return f"""
, touches AS ({touches})
, ctx AS (
    SELECT *,
        row_number() OVER (PARTITION BY journey_id ORDER BY "timestamp", impression_id) AS pos,
        count(*) OVER (PARTITION BY journey_id) AS n,
        count(*) OVER (PARTITION BY journey_id, campaign) AS m
    FROM touches
), kk AS (
    SELECT journey_id,
           count(DISTINCT campaign) + max(CASE WHEN campaign IS NULL THEN 1 ELSE 0 END) AS k
    FROM touches GROUP BY journey_id
), full_ctx AS (
    SELECT ctx.*, kk.k FROM ctx JOIN kk ON ctx.journey_id IS NOT DISTINCT FROM kk.journey_id
), credit AS (
    SELECT 'first_touch' AS model, journey_id, impression_id, campaign,
           CAST(CASE WHEN pos = 1 THEN 1 ELSE 0 END AS DOUBLE) AS credit, click, attribution
    FROM full_ctx
    UNION ALL
    SELECT 'last_touch', journey_id, impression_id, campaign,
           CAST(CASE WHEN pos = n THEN 1 ELSE 0 END AS DOUBLE), click, attribution
    FROM full_ctx
    UNION ALL
    SELECT 'linear', journey_id, impression_id, campaign, CAST(1 AS DOUBLE) / n, click, attribution
    FROM full_ctx
    UNION ALL
    SELECT 'shapley', journey_id, impression_id, campaign, CAST(1 AS DOUBLE) / (k * m), click,
           attribution
    FROM full_ctx
)
"""


_CONVERSION_TOUCHES = """
    SELECT conversion_id AS journey_id, impression_id, campaign, "timestamp", click, attribution
    FROM silver WHERE conversion_id IS NOT NULL
"""

_USER_TOUCHES = """
    SELECT uid AS journey_id, impression_id, campaign, "timestamp", click, attribution
    FROM (SELECT *, bool_or(conversion) OVER (PARTITION BY uid) AS user_converted FROM silver)
    WHERE user_converted
"""

_CREDIT = _credit_sql(_CONVERSION_TOUCHES)


def _one_model(model: str) -> str:
    return with_silver(
        _CREDIT
        + f"SELECT model, journey_id, impression_id, campaign, credit FROM credit WHERE model = '{model}'"
    )


FIRST_TOUCH_ATTRIBUTION_SQL = _one_model("first_touch")
LAST_TOUCH_ATTRIBUTION_SQL = _one_model("last_touch")
LINEAR_ATTRIBUTION_SQL = _one_model("linear")
SHAPLEY_ATTRIBUTION_SQL = _one_model("shapley")

ATTRIBUTED_CONVERSIONS_SQL = with_silver(
    _CREDIT + "SELECT model, journey_id, impression_id, campaign, credit FROM credit"
)

USER_GRAIN_ATTRIBUTION_SQL = with_silver(
    _credit_sql(_USER_TOUCHES)
    + "SELECT model, journey_id, impression_id, campaign, credit FROM credit"
)

MODEL_AGREEMENT_SQL = with_silver(
    _CREDIT
    + f"""
, per AS (
    SELECT model, journey_id,
           coalesce(sum(credit) FILTER (WHERE click), 0) >= 0.5 - 1e-9 AS pred,
           coalesce(bool_or(attribution), false) AS label
    FROM credit GROUP BY model, journey_id
), c AS (
    SELECT model,
           count(*) FILTER (WHERE pred AND label) AS tp,
           count(*) FILTER (WHERE pred AND NOT label) AS fp,
           count(*) FILTER (WHERE NOT pred AND NOT label) AS tn,
           count(*) FILTER (WHERE NOT pred AND label) AS fn
    FROM per GROUP BY model
), r AS (
    SELECT *, {ratio_sql("tp", "tp + fp")} AS prec, {ratio_sql("tp", "tp + fn")} AS rec FROM c
)
SELECT model, tp AS true_positives, fp AS false_positives, tn AS true_negatives,
       fn AS false_negatives, {ratio_sql("tp + tn", "tp + fp + tn + fn")} AS agreement,
       prec AS "precision", rec AS recall,
       CASE WHEN prec + rec <> 0 THEN 2 * prec * rec / (prec + rec) END AS f1
FROM r
"""
)

_CAMPAIGN_SIDE = """
, spend AS (
    SELECT campaign, count(*) AS impressions, sum(cost) AS spend,
           count(*) FILTER (WHERE click) AS clicks,
           count(*) FILTER (WHERE conversion) AS conversions,
           count(*) FILTER (WHERE attribution) AS platform_attributed,
           avg(cost_per_order_predicted) AS avg_cpo
    FROM silver GROUP BY campaign
), credited AS (
    SELECT model, campaign, sum(credit) AS credited FROM credit GROUP BY model, campaign
), models AS (
    SELECT * FROM (VALUES ('first_touch'), ('last_touch'), ('linear'), ('shapley')) v(model)
)
"""

MODEL_CPA_SQL = with_silver(
    _CREDIT
    + _CAMPAIGN_SIDE
    + f"""
, j AS (
    SELECT models.model, s.campaign, coalesce(c.credited, 0) AS credited_conversions, s.spend,
           s.avg_cpo
    FROM spend s CROSS JOIN models
    LEFT JOIN credited c ON c.model = models.model AND c.campaign IS NOT DISTINCT FROM s.campaign
)
SELECT model, campaign, credited_conversions, spend,
       {ratio_sql("spend", "credited_conversions")} AS model_cpa, avg_cpo,
       {ratio_sql("spend", "credited_conversions")} - avg_cpo AS cpa_cpo_gap
FROM j
"""
)

CAMPAIGN_ATTRIBUTION_SCORECARD_SQL = with_silver(
    _CREDIT
    + _CAMPAIGN_SIDE
    + f"""
, wide AS (
    SELECT campaign,
           sum(credited) FILTER (WHERE model = 'first_touch') AS f,
           sum(credited) FILTER (WHERE model = 'last_touch') AS l,
           sum(credited) FILTER (WHERE model = 'linear') AS li,
           sum(credited) FILTER (WHERE model = 'shapley') AS sh
    FROM credited GROUP BY campaign
)
SELECT s.campaign, impressions, spend,
       {pct_sql("clicks", "impressions")} AS ctr,
       {pct_sql("conversions", "impressions")} AS cvr,
       platform_attributed,
       coalesce(f, 0) AS first_touch_credit, coalesce(l, 0) AS last_touch_credit,
       coalesce(li, 0) AS linear_credit, coalesce(sh, 0) AS shapley_credit
FROM spend s LEFT JOIN wide w ON w.campaign IS NOT DISTINCT FROM s.campaign
"""
)

ROAS_SQL = with_silver(
    _CREDIT
    + f"""
, spend AS (SELECT campaign, sum(cost) AS spend FROM silver GROUP BY campaign)
, lt AS (
    SELECT campaign, count(*) AS n FROM credit WHERE model = 'last_touch' AND credit > 0
    GROUP BY campaign
)
, per AS (
    SELECT s.campaign, s.spend, CAST(coalesce(lt.n, 0) AS BIGINT) AS credited_conversions
    FROM spend s LEFT JOIN lt ON lt.campaign IS NOT DISTINCT FROM s.campaign
)
, both_rows AS (
    SELECT * FROM per
    UNION ALL
    SELECT NULL, sum(spend), CAST(sum(credited_conversions) AS BIGINT) FROM per
)
SELECT campaign, spend, credited_conversions, CAST(credited_conversions AS DOUBLE) AS revenue,
       {ratio_sql("CAST(credited_conversions AS DOUBLE)", "spend")} AS roas,
       {ratio_sql("CAST(credited_conversions AS DOUBLE)", "spend")} > 1 AS profitable
FROM both_rows
"""
)
