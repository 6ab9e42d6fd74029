"""Customer lifecycle analytics for marketplace order data, on Spark.

Raw order exports are staged, turned into order and customer facts, and
summarised as acquisition cohorts, retention, inactivity-based churn and
monthly revenue, with data checks and mart validation that also run on Spark.
"""

__version__ = "0.1.0"
