"""Declared schemas, table loading and persisted outputs."""
