"""tillflow: a Spark-native retail sales analytics engine.

Landing sales lines, saved user documents and saved weather lookups are
turned into a clean sales table, enriched with each customer's current
profile and local weather, split into warehouse tables, summarized into
reports, and loaded into a versioned Parquet warehouse under explicit
write rules (append, strict insert, insert-or-ignore, upsert).

Everything is expressed with the DataFrame API so that Catalyst can push
filters and projections into the Parquet scans, and every stage scales
with the cluster: no stage passes a whole table through the driver.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming", "tables", "jobs"]
