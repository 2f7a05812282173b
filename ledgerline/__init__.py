"""Subscription analytics on Spark.

Raw customer, user, subscription, payment and usage feeds are typed into silver
tables, audited by data-quality rules, and rolled up into monthly gold marts
(recurring revenue, active / new / churned customers, DAU/MAU) with reports,
reconciliations, streaming variants and a few learned models on top.  Every
transformation is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
