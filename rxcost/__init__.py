"""rxcost: prescription-benefit price-transparency analytics on Apache Spark.

Raw price requests, quotes, covered alternatives, claims, prior-authorization
cases and the call log are copied to a bronze layer, conformed into silver and
aggregated into gold KPI tables. Every transformation is a function from Spark
DataFrames to a DataFrame, so Catalyst plans each job end to end.
"""

__all__ = ["schemas"]
