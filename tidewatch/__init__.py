"""tidewatch: web-traffic analytics, load forecasting and capacity planning on Spark.

The package turns access logs, metric-store exports, controller tick logs and live
request streams into typed tables and dense time series, measures burstiness,
errors, latency and autocorrelation, forecasts demand with exponential baselines and
MLlib boosted trees, and recommends replica counts for many services at once.

Layout:
    sources/    readers and parsers (log lines, request messages, metric exports)
    functions/  reusable column expressions (bucketing, request splitting, rounding)
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end jobs taking (spark, tables_dir) and returning a DataFrame
    streaming/  Structured Streaming jobs over the request message stream
"""

__all__ = ["session"]
