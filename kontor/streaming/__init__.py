"""Structured Streaming forms of the ledger, windows and log monitors."""
