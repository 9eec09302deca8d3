"""kontor: an event-sourced account ledger and bulk ID assignment on Spark.

The library turns partitioned logs of deposit, withdrawal and balance commands
into ordered ledger events, balances, statements, snapshots and audits, in
batch and in Structured Streaming, and assigns IDs to betting entities in bulk.

Every operator is a plain function on DataFrames; the ``plans`` package holds
ready-made jobs that read the standard tables from a folder.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
