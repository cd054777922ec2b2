"""Workflows that apply operators to stored tables: syncs, loads, schema changes and request handling."""
