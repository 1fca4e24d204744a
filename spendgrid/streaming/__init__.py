"""Structured Streaming over arriving ledger rows and uploads."""
