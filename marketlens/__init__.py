"""marketlens: financial-text analytics on Spark.

Turns landed post-search responses and news archive crawls into typed tables,
filters and ranks posts, scores posts and articles for sentiment with a model
the caller supplies, and writes results to Parquet, CSV or JDBC, in batch or
with Structured Streaming. Every operator is a DataFrame -> DataFrame
transform or a Column expression, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
