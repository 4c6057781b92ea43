"""What every customer will spend in the next 90 days, learned from purchase history.

The model learns how spending before a day relates to spending in the 90 days from it. It is tested
on the last 90 days, whose purchases it never saw, and learned again with them for today's forecast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import money_total
from tillwise.operators.ranking import with_average_rank
from tillwise.plans import rfm
from tillwise.session import saved

PERIOD_DAYS = 90
# Spending of the last so many days is a feature of its own, as is that of all days.
RECENT_DAYS = [30, 90, 180]
SHRINKAGE = 0.02
# Fewer buyers than this teach nothing.
MIN_BUYERS = 20


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per customer and day."""
    day = F.to_date("transaction_ts").alias("day")
    return rfm.rfm_base(purchases).groupBy("customer_id", day).agg(F.count("*").alias("n"), money_total().alias("revenue"))


def spend_history(days: DataFrame, asked: dt.date) -> DataFrame:
    """Every customer who bought before the day `asked`, with features of those purchases,
    `recent_spend` in the period before that day and `actual_spend` in the one that starts on it."""
    before = days.where(F.col("day") < F.lit(asked))
    ago = F.datediff(F.lit(asked), "day")
    within = lambda column, most: F.coalesce(F.sum(F.when(ago <= most, F.col(column))), F.lit(0)).cast("double")
    positive = lambda c: F.log1p(F.greatest(c, F.lit(0.0)))
    seen = before.groupBy("customer_id").agg(
        money_total().alias("spend"), F.sum("n").cast("double").alias("purchases"),
        F.min(ago).cast("double").alias("pause"), F.max(ago).cast("double").alias("known_days"),
        *[within("revenue", r).alias(f"spend_{r}") for r in RECENT_DAYS], *[within("n", r).alias(f"purchases_{r}") for r in RECENT_DAYS],
    )
    features = {c: positive(F.col(c)) for c in seen.columns if c != "customer_id"}
    features["daily_spend"] = positive(F.col("spend") / F.col("known_days") * PERIOD_DAYS)
    named = seen.select("customer_id", F.col(f"spend_{PERIOD_DAYS}").alias("recent_spend"), *[c.alias(n) for n, c in features.items()])
    described = VectorAssembler(inputCols=list(features), outputCol="features").transform(named).select("customer_id", "recent_spend", "features")
    period = days.where(F.col("day").between(F.lit(asked), F.date_add(F.lit(asked), PERIOD_DAYS - 1)))
    later = period.groupBy("customer_id").agg(money_total().alias("actual_spend"))
    return described.join(later, "customer_id", "left").fillna(0.0, ["actual_spend"])


class SpendModel:
    """Chance to buy at all times the amount buyers spend, scaled so that the forecasts for the customers
    learned from add up to what they spent.

    Both parts are fitted on a log scale, where a few very large accounts do not outweigh all others.
    """

    def __init__(self, rows: DataFrame):
        bought = F.col("actual_spend") > 0
        buyers, others = rows.agg(F.count_if(bought), F.count_if(~bought)).first()
        self.parts, self.scale = [], 1.0
        if buyers < MIN_BUYERS:
            return
        if others:
            chance = LogisticRegression(labelCol="label", regParam=SHRINKAGE, probabilityCol="chance", predictionCol="buys", rawPredictionCol="odds")
            self.parts.append(chance.fit(rows.withColumn("label", bought.cast("double"))))
        amount = LinearRegression(labelCol="label", regParam=SHRINKAGE, predictionCol="log_amount")
        self.parts.append(amount.fit(rows.where(bought).withColumn("label", F.log1p("actual_spend"))))
        spent, expected = self.forecast(rows).agg(F.sum(F.when(bought, F.col("actual_spend"))), F.sum("predicted_spend")).first()
        self.scale = spent / expected if expected else 1.0

    def forecast(self, rows: DataFrame) -> DataFrame:
        """`rows` with `predicted_spend` in place of the features; what customers spent lately if there
        were too few to learn from."""
        if not self.parts:
            return rows.withColumn("predicted_spend", F.greatest("recent_spend", F.lit(0.0))).drop("features")
        made = reduce(lambda df, part: part.transform(df), self.parts, rows)
        chance = vector_to_array("chance")[1] if "chance" in made.columns else F.lit(1.0)
        amount = F.greatest(F.expm1("log_amount"), F.lit(0.0))
        return made.withColumn("predicted_spend", chance * amount * self.scale).select(*[c for c in rows.columns if c != "features"], "predicted_spend")


def spend_forecasts(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tested forecasts as of 90 days before the analysis date (`customer_id`, `recent_spend`,
    `actual_spend`, `predicted_spend`), and those for the 90 days from it (without `actual_spend`)."""
    days = saved(daily_spend(purchases))
    newest = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    today, period = newest + dt.timedelta(days=1), dt.timedelta(days=PERIOD_DAYS)
    cut = today - period
    tested = saved(spend_history(days, cut))
    earlier = SpendModel(saved(spend_history(days.where(F.col("day") < F.lit(cut)), cut - period)))
    current = SpendModel(tested).forecast(spend_history(days, today).drop("actual_spend"))
    columns = ["customer_id", "recent_spend", "actual_spend", "predicted_spend"]
    return earlier.forecast(tested).select(columns), current.select("customer_id", "recent_spend", "predicted_spend")


def forecast_error(tested: DataFrame, forecast: str) -> tuple[float | None, float]:
    """How often the bigger of two spenders has the higher forecast, and how far the total is off.

    The first is measured between customers who spent something and those who did not, the second
    as a share of the actual total.
    """
    ranked = with_average_rank(tested.select(F.col(forecast).alias("f"), (F.col("actual_spend") > 0).alias("bought")), "f", "rank")
    r = ranked.agg(F.count_if("bought").alias("p"), F.count("*").alias("n"), F.sum(F.when(F.col("bought"), F.col("rank"))).alias("ranks")).first()
    pairs = r["p"] * (r["n"] - r["p"])
    total = tested.agg(F.coalesce(F.sum(forecast), F.lit(0.0)).alias("f"), F.coalesce(F.sum("actual_spend"), F.lit(0.0)).alias("a")).first()
    order = (r["ranks"] - r["p"] * (r["p"] + 1) / 2) / pairs if pairs else None
    return order, (total["f"] - total["a"]) / total["a"] if total["a"] else 0.0
