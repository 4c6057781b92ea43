"""Which customers will not buy in the next 90 days: a classifier over purchase history.

The model learns how customers looked 180 days before the analysis date and whether they bought in the
90 days after that. It is tested on the last 90 days, whose purchases it never saw, and then applied to
today's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_average_rank
from tillwise.plans import rfm
from tillwise.session import saved

PERIOD_DAYS = 90
# Purchases of the last so many days are features of their own.
RECENT_DAYS = [30, 90, 180]
SHRINKAGE = 0.001


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Purchases per customer and day."""
    return rfm.rfm_base(purchases).groupBy("customer_id", F.to_date("transaction_ts").alias("day")).agg(F.count("*").alias("n"))


def history(days: DataFrame, asked: dt.date) -> DataFrame:
    """Every customer who bought before the day `asked`, described by purchases before it, and whether
    they `churned`: bought nothing in the period that starts on that day."""
    day, before = F.lit(asked), F.col("day") < F.lit(asked)
    period = F.col("day").between(day, F.date_add(day, PERIOD_DAYS - 1))
    per_customer = days.groupBy("customer_id").agg(
        F.max(F.when(before, F.col("day"))).alias("last"),
        F.min(F.when(before, F.col("day"))).alias("first"),
        F.count_if(before).alias("days"),
        F.sum(F.when(before, F.col("n"))).alias("purchases"),
        *[F.coalesce(F.sum(F.when(before & (F.col("day") >= F.date_sub(day, r)), F.col("n"))), F.lit(0)).alias(f"last_{r}") for r in RECENT_DAYS],
        (~F.bool_or(period)).alias("churned"),
    )
    return per_customer.where("last is not null").withColumn("days_since_last", F.datediff(day, "last")).withColumn("known_days", F.datediff(day, "first"))


def _features() -> dict[str, Column]:
    """Counts and spans on a log scale, and the pause since the last purchase against the usual one."""
    pause = F.col("known_days") / F.col("days")
    return {
        **{c: F.log1p(F.col(c).cast("double")) for c in ("days_since_last", "purchases", "known_days", *[f"last_{r}" for r in RECENT_DAYS])},
        "late": F.log1p(F.col("days_since_last") / pause),
    }


def _with_features(rows: DataFrame) -> DataFrame:
    made = _features()
    numbers = rows.select("customer_id", F.col("days_since_last").alias("pause"), "churned", *[c.alias(n) for n, c in made.items()])
    return VectorAssembler(inputCols=list(made), outputCol="features").transform(numbers)


class ChurnModel:
    """Churn probabilities learned from the histories of one day."""

    def __init__(self, rows: DataFrame):
        found = dict(rows.groupBy("churned").count().collect())
        self.share = (found.get(True, 0) + 0.5) / (sum(found.values()) + 1)
        self.fitted = None
        if len(found) == 2:
            learner = LogisticRegression(labelCol="label", regParam=SHRINKAGE, maxIter=100)
            self.fitted = learner.fit(_with_features(rows).withColumn("label", F.col("churned").cast("double")))

    def scored(self, rows: DataFrame) -> DataFrame:
        """customer_id, days_since_last, churn_probability and churned of every history; the share of
        churned customers for all if only one outcome was there to learn from."""
        made = _with_features(rows)
        if self.fitted:
            made, chance = self.fitted.transform(made), vector_to_array("probability")[1]
        else:
            chance = F.lit(self.share)
        return made.select("customer_id", F.col("pause").alias("days_since_last"), chance.alias("churn_probability"), "churned")


def ranking_quality(scored: DataFrame, score: str) -> float | None:
    """Share of pairs of a churned and another customer in which the churned one scores higher (ties
    count half); None if there is no such pair."""
    ranked = with_average_rank(scored.select(F.col(score).cast("double").alias("s"), "churned"), "s", "rank")
    r = ranked.agg(F.count_if("churned").alias("p"), F.count("*").alias("n"), F.sum(F.when(F.col("churned"), F.col("rank"))).alias("ranks")).first()
    pairs = r["p"] * (r["n"] - r["p"])
    return (r["ranks"] - r["p"] * (r["p"] + 1) / 2) / pairs if pairs else None


def churn_predictions(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tested probabilities as of 90 days before the analysis date, and those for the 90 days from it
    (`customer_id`, `days_since_last`, `churn_probability`)."""
    days = saved(purchase_days(purchases))
    newest = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    today = newest + dt.timedelta(days=1)
    period = dt.timedelta(days=PERIOD_DAYS)
    # Only what happened before the tested period may teach.
    model = ChurnModel(saved(history(days.where(F.col("day") < F.lit(today - period)), today - 2 * period)))
    return model.scored(history(days, today - period)), model.scored(history(days, today)).drop("churned")
