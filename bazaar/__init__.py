"""bazaar: Spark jobs for a product-catalog crawl and a key/value message feed.

The package turns raw crawl responses, captured message topics and search
documents into typed tables and reports, using the DataFrame API so that
Catalyst plans every step and the work scales with the cluster.

Subpackages:
    functions  column expressions: strict JSON, typing, tokens, relevance
    sources    readers for tables, topics, CSV and document stores
    operators  DataFrame -> DataFrame building blocks
    streaming  Structured Streaming jobs with checkpoints
    plans      whole jobs of (spark, tables_dir) that return a DataFrame
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
