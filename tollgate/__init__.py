"""Gated ingestion and reconciliation on Spark.

Untrusted rows arrive as text; every row is checked once, structurally broken rows are set aside
with a reason, rows whose key is already in production are held for a person to decide, and the
rest are written as typed Parquet. Reports over the control logs describe what happened.
"""

__all__ = ["session", "spec"]
