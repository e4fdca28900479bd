"""lodestar: k-means clustering of 2-D points, seeded graph partitioning and
in-degree ranking as Spark DataFrame jobs.

The package is organised by role:

- ``lodestar.sources``: readers for raw text lines and typed tables, and the
  writers for text reports, per-round state and catalog tables.
- ``lodestar.functions``: column expressions (strict number parsing,
  point validity, nearest-centroid selection).
- ``lodestar.operators``: DataFrame-to-DataFrame building blocks
  (assignment, partial sums, label spreading, in-degree counts, sketches).
- ``lodestar.plans``: end-to-end queries over a folder of Parquet tables.
- ``lodestar.streaming``: Structured Streaming versions of ingestion and
  running aggregates.
"""

from lodestar.session import build_session, configure_session

__all__ = ["build_session", "configure_session"]
