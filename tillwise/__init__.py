"""tillwise: customer segmentation analytics on a retail purchase log, built on Spark.

The library turns a raw point-of-sale log into a typed purchase table and derives
RFM scores and segments, promotion-use tiers, churn flags, descriptive breakdowns,
income hypothesis tests, k-means clusters and dashboard tables from it. Every
analysis is a lazy DataFrame plan; heavy work runs as Spark jobs.
"""

__all__ = ["session"]
