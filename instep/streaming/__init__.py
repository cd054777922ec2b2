"""Structured Streaming queries that keep tables up to date as numbered batches and requests arrive."""
