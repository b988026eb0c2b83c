"""Structured Streaming and incremental jobs over landed ledger files."""
