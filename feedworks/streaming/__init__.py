"""Helpers for running streaming queries, and operators that keep state across micro-batches."""
