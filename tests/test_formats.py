from pyspark.sql import functions as F

from tillwise.functions.formats import money_label, percent_label


def test_money_and_percent_labels(spark):
    df = spark.createDataFrame([(2534990.0,), (453630.0,), (-1200.0,), (33.4,)], "v double")
    got = df.select(money_label(F.col("v"), "M").alias("m"), money_label(F.col("v"), "K").alias("k"),
                    percent_label(F.col("v")).alias("p")).collect()
    assert got[0].m == "$2.53M" and got[1].k == "$453.63K" and got[2].k == "($1.20K)" and got[3].p == "33.40%"
