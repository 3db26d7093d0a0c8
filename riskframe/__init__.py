"""riskframe: Spark-native operators and jobs for the life of a rare-event risk model.

The package covers ingest, point-in-time joins, incremental daily feature tables,
category grouping and encoding, distributed training and batch scoring, gains,
capture and drift reports, JSON and document tables, and table validation and
upkeep. Every operator takes and returns Spark DataFrames (or Columns) so that
Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session", "tables"]
