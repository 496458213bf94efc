"""driftline: a PySpark library for panel price forecasting, feature building and monitoring.

Every operator is a function from DataFrames to a DataFrame.  Time-series operators work on
a panel: each market is one series keyed by ``market_id`` and ordered by ``date``; windows are
always partitioned by the series key so work spreads over the cluster.
"""

__all__ = ["session", "schema"]
