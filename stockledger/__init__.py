"""Spark jobs for a meter factory's production and logistics records.

The library loads raw client records into typed tables, completes them with
declared defaults and keys, validates them in bulk (format, uniqueness and
referential rules), keeps stock balances from receipts, write-offs and sales in
batch and in Structured Streaming, and answers lookups and reconciliation
reports on top of the accepted tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
