"""clicklens: e-commerce clickstream analytics on Spark DataFrames.

Batch reports over page actions (user cohorts, session length and depth,
stratified session samples, category rankings, page-flow conversion, hot
products per sales area) and a Structured Streaming job over ad clicks
(per-day counts, a self-feeding blacklist, province leaderboards and minute
trends).  Every operator is a function from DataFrames to DataFrames built on
Spark's native expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
