"""Risk that a customer stops buying, learnt from who stopped before.

All features are taken as of a point in time, from rows before it only: as of one
window before the snapshot, since when it is known who bought again, and as of the
snapshot itself, for the forecast. Both come from one pass over each fact table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions import snapshot_literal, whole_days
from clientlens.operators.common import distinct_rows
from clientlens.operators.engagement import distinct_activities
from clientlens.operators.lines import LINE_KEY
from clientlens.session import stable

#: Customers are dealt to so many folds; each is scored by a model fitted without its own.
FOLDS = 5


def _earlier(moment: Column, days: int) -> Column:
    return moment - F.make_dt_interval(days=F.lit(days))


def _by_moment(rows: DataFrame, totals: list[Column]) -> DataFrame:
    """One row per customer and moment (numbered from 0) from one aggregation."""
    per_customer = rows.groupBy("customer_id").agg(F.array(*totals).alias("totals"))
    exploded = per_customer.select("customer_id", F.posexplode("totals").alias("moment", "t"))
    return exploded.select("customer_id", "moment", "t.*")


def order_history(order_lines: DataFrame, moments: list[Column], window: int) -> DataFrame:
    """What each customer had ordered by each moment; no row for those without an order until then."""
    lines = distinct_rows(order_lines, LINE_KEY, ["customer_id", "order_ts"]).where(F.col("customer_id").isNotNull())
    last = [F.max(F.when(F.col("order_ts") < m, F.col("order_ts"))).alias(f"last_{i}") for i, m in enumerate(moments)]
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_ts").alias("at"), *last)

    def as_of(i: int, moment: Column) -> Column:
        before = F.col("at") < moment
        return F.struct(
            F.count_if(before).alias("orders"),
            F.count_if(before & (F.col("at") >= _earlier(moment, window))).alias("recent_orders"),
            F.count_if(before & (F.col("at") >= _earlier(moment, 2 * window))).alias("late_orders"),
            whole_days(F.min("at"), moment).alias("tenure"),
            whole_days(F.max(f"last_{i}"), moment).alias("silent_days"),
            (F.max(f"last_{i}") >= _earlier(moment, window)).alias("bought_lately"),
        )

    return _by_moment(orders, [as_of(i, m) for i, m in enumerate(moments)]).where("orders > 0")


def activity_history(activities: DataFrame, moments: list[Column], window: int) -> DataFrame:
    """Activities of each customer in the window before each moment and in the one before that, and days since the last."""
    acts = distinct_activities(activities, ["customer_id", "activity_ts"])
    at = F.col("activity_ts")

    def as_of(moment: Column) -> Column:
        recent = _earlier(moment, window)
        return F.struct(
            F.count_if((at < moment) & (at >= recent)).alias("activities"),
            F.count_if((at < recent) & (at >= _earlier(moment, 2 * window))).alias("prior_activities"),
            whole_days(F.max(F.when(at < moment, at)), moment).alias("idle_days"),
        )

    return _by_moment(acts, [as_of(m) for m in moments])


def features() -> dict[str, Column]:
    """What the model sees: how often and how lately a customer bought, and how their engagement grew or decayed."""
    rate = F.col("orders") / (F.col("tenure") + 30)
    return {
        "log_orders": F.log("orders"),
        "log_rate": F.log(rate),
        "log_tenure": F.log1p("tenure"),
        "log_silent_days": F.log1p("silent_days"),
        "log_missed_orders": F.log1p(F.col("silent_days") * rate),
        "log_recent_orders": F.log1p("recent_orders"),
        "log_late_orders": F.log1p("late_orders"),
        "log_activities": F.log1p("activities"),
        "engagement_decay": F.log1p("activities") - F.log1p("prior_activities"),
        "log_idle_days": F.log1p(F.coalesce("idle_days", F.lit(3650))),
    }


@dataclass(frozen=True)
class ChurnForecast:
    """Every buyer's risks, the model behind the forecast, and how well risks rank customers that the model didn't see.

    The AUCs are those of the held-out risk and, to compare with, of the days since
    the last order; null where nobody or everybody stopped.
    """

    customers: DataFrame
    model: PipelineModel | None
    labelled_customers: int
    heldout_auc: float | None
    silence_auc: float | None


def _fit(labelled: DataFrame) -> PipelineModel | None:
    """A logistic model of ``churned``; none without any labelled customer."""
    if labelled.isEmpty():
        return None
    inputs = VectorAssembler(inputCols=list(features()), outputCol="features")
    rows = inputs.transform(labelled.withColumn("label", F.col("churned").cast("double")))
    return PipelineModel([inputs, LogisticRegression(maxIter=200).fit(rows)])


def _score(model: PipelineModel | None, rows: DataFrame, name: str) -> DataFrame:
    if model is None:
        return rows.select("customer_id", F.lit(None).cast("double").alias(name))
    return model.transform(rows).select("customer_id", vector_to_array("probability")[1].alias(name))


def churn_forecast(
    profiles: DataFrame, order_lines: DataFrame, activities: DataFrame, snapshot=None, window: int = 90
) -> ChurnForecast:
    """Who stopped buying in the last ``window`` days, and who will in the next, for each profile that has ordered.

    ``churned`` tells whether a customer with orders before the window has none in
    it; it is null for those who first bought within. ``heldout_risk`` predicts it
    from what was known before the window, with a model that didn't see the
    customer. ``churn_risk`` is the forecast for the time after the snapshot. A
    risk is null only where there is no labelled customer to learn from.
    """
    now = snapshot_literal(snapshot)
    moments = [_earlier(now, window), now]
    history = order_history(order_lines, moments, window).join(profiles.select("customer_id"), "customer_id", "left_semi")
    history = history.join(activity_history(activities, moments, window), ["customer_id", "moment"], "left")
    history = stable(history.fillna(0, ["activities", "prior_activities"]).withColumns(features()))
    today = history.where("moment = 1")
    labels = today.select("customer_id", (~F.col("bought_lately")).alias("churned"))
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS))
    labelled = stable(history.where("moment = 0").join(labels, "customer_id").withColumn("fold", fold))

    heldout = [
        _score(_fit(labelled.where(F.col("fold") != i)), labelled.where(F.col("fold") == i), "heldout_risk")
        for i in range(FOLDS)
    ]
    heldout = labelled.select("customer_id", "churned", "silent_days").join(
        reduce(DataFrame.unionByName, heldout), "customer_id"
    )
    heldout, model = stable(heldout), _fit(labelled)
    customers = today.select("customer_id", F.col("activities").alias("recent_activities"), "prior_activities")
    customers = customers.join(heldout.drop("silent_days"), "customer_id", "left")
    customers = customers.join(_score(model, today, "churn_risk"), "customer_id").select(
        "customer_id", "churned", "recent_activities", "prior_activities", "heldout_risk", "churn_risk"
    )

    stayed, left = heldout.agg(F.count_if(~F.col("churned")), F.count_if("churned")).first()
    rows = heldout.withColumn("label", F.col("churned").cast("double")).where("heldout_risk IS NOT NULL")

    def auc(column: str) -> float | None:
        if not stayed or not left:
            return None
        ranked = rows.withColumn("rank", F.col(column).cast("double"))
        return BinaryClassificationEvaluator(rawPredictionCol="rank", numBins=0).evaluate(ranked)

    return ChurnForecast(customers, model, stayed + left, auc("heldout_risk"), auc("silent_days"))
