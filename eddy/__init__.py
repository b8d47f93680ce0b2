"""eddy: keyed, ordered event processing on Spark SQL and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame, so jobs chain
them with ``DataFrame.transform``. Order-sensitive operators take an explicit
order column (an arrival offset such as ``seq``) because DataFrames have no
row order of their own.
"""

__all__ = ["operators", "plans", "sources", "functions", "streaming", "jobs"]
