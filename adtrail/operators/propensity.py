"""How likely an impression is to lead to a conversion, learned up to a point in time.

The model is a logistic regression over hashed categories, fitted by Spark on
all rows before the cut. It knows what was known then: later conversions count
as none. As recent rows had less time to convert, the time that each was
watched is one of the categories, and new rows are scored as if watched longest.

A row is described by its own context and by its user's days before. These come
from a table with one row for each user and day, so even a user with a large
share of the log adds at most one row for each day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.schemas import SECONDS_PER_DAY
from adtrail.sources.layers import new_run_dir

CUT = 21 * SECONDS_PER_DAY
#: Days of watching that count alike.
WATCHED_STEP = 3
FEATURES = 1 << 16
CONTEXT = ["campaign", "cat1", "cat2", "cat3", "cat4", "cat5", "cat6", "cat7", "cat8", "cat9"]


def _day(seconds: str) -> Column:
    return F.floor(F.col(seconds) / SECONDS_PER_DAY)


def _magnitude(value: Column) -> Column:
    """The value's power of two, as a category; missing values are one of their own."""
    return F.coalesce(F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)).cast("string"), F.lit("none"))


def days_before(silver: DataFrame, cut: int) -> DataFrame:
    """For each user and active day: touches, clicks and known conversions on earlier days."""
    known = F.col("conversion") & (F.col("timestamp") < cut) & (F.col("conversion_timestamp") < cut)
    touches = silver.select("uid", _day("timestamp").alias("day"), F.lit(1).alias("touches"), F.col("click").cast("int").alias("clicks"), F.lit(0).alias("conversions"))
    conversions = silver.where(known).select("uid", _day("conversion_timestamp").alias("day"), F.lit(0).alias("touches"), F.lit(0).alias("clicks"), F.lit(1).alias("conversions"))
    days = touches.unionAll(conversions).where("uid IS NOT NULL").groupBy("uid", "day").agg(
        *(F.sum(c).alias(c) for c in ("touches", "clicks", "conversions"))
    )
    earlier = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("uid", "day", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in ("touches", "clicks", "conversions")))


def _described(silver: DataFrame, cut: int) -> DataFrame:
    """Rows with their categories, and the outcome as far as it was known at ``cut``."""
    watched = F.floor((cut - 1 - F.col("timestamp")) / (WATCHED_STEP * SECONDS_PER_DAY))
    longest = (cut - 1) // (WATCHED_STEP * SECONDS_PER_DAY)
    known = F.col("conversion") & F.coalesce(F.col("conversion_timestamp") < cut, F.lit(False))
    rows = silver.withColumn("day", _day("timestamp")).join(days_before(silver, cut), ["uid", "day"], "left")
    return rows.select(
        "impression_id", "timestamp", "conversion", known.cast("double").alias("label"), *CONTEXT,
        F.when(F.col("timestamp") < cut, watched).otherwise(longest).cast("string").alias("watched"),
        F.col("click").cast("string").alias("clicked"),
        _magnitude(F.col("time_since_last_click")).alias("last_click"),
        _magnitude(F.col("cost") * 1e6).alias("price"),
        *(_magnitude(F.col(c)).alias(c) for c in ("touches_before", "clicks_before", "conversions_before")),
    )


def conversion_propensity(silver: DataFrame, cut: int = CUT, penalty: float = 1e-2) -> DataFrame:
    """Probability of a conversion for every silver row from ``cut`` on.

    Returns ``impression_id``, ``conversion`` (what came true) and
    ``predicted_conversion``, above 0 and below 1. A score depends on the rows
    before ``cut``, on the row's own context and on its user's earlier days,
    never on later rows or on any outcome after ``cut``. If no conversion was
    known at ``cut``, or nothing else, every row gets the known share, moved
    half a row toward the middle.
    """
    rows = _described(silver, cut)
    categories = [c for c in rows.columns if c not in ("impression_id", "timestamp", "conversion", "label")]
    hasher = FeatureHasher(inputCols=categories, outputCol="features", numFeatures=FEATURES)
    past = rows.where(F.col("timestamp") < cut)
    n, positive = silver.where(F.col("timestamp") < cut).agg(
        F.count("*"), F.count_if(F.col("conversion") & (F.col("conversion_timestamp") < cut))
    ).first()
    later = rows.where(F.col("timestamp") >= cut)
    if positive in (0, n):
        probability = F.lit((positive + 0.5) / (n + 1))
    else:
        fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=25).fit(hasher.transform(past.select("label", *categories)))
        # Tasks get the stored model; the fitted one drags its training summary and session along.
        path = new_run_dir(silver.sparkSession, "conversion_model")
        fitted.save(path)
        later = LogisticRegressionModel.load(path).transform(hasher.transform(later))
        probability = vector_to_array("probability")[1]
    within = F.greatest(F.least(probability, F.lit(1 - 1e-9)), F.lit(1e-9))
    return later.select("impression_id", "conversion", within.alias("predicted_conversion"))
