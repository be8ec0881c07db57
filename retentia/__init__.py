"""retentia: subscription churn and revenue-retention analytics on Spark.

From customer, subscription, usage, support and billing tables the package
builds point-in-time features, scores and explains churn risk, values
retention offers and produces portfolio, cohort and BI reports - all as
DataFrame and Spark SQL operations that partition with the data.
"""

__version__ = "0.1.0"
