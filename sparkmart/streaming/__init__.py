"""Structured Streaming forms of the loads: staging, facts, the ledger and row validation."""
