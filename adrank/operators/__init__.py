"""Reusable DataFrame operators: filters, aggregates and per-group ranking."""
