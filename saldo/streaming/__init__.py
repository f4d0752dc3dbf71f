"""Structured Streaming versions of the ledger migration and of two reports."""
