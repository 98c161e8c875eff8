"""demandcast: order-demand analytics and forecasting on Spark.

The library turns raw order facts, order status events and status summary
sheets into daily and weekly time series, adds calendar and moving-average
features, fits MLlib random forests for total, delivered and cancelled orders,
reports holdout error and ensemble intervals, and publishes forecasts.

Every public function maps DataFrames to DataFrames; nothing is collected to
the driver except validation counts and small size checks.
"""

TARGETS = ("total", "delivered", "cancelled")
