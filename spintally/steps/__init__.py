"""Standalone queries for each step of the daily pipeline, for tracing the lineage of a row or metric."""
