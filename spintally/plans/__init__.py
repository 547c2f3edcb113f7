"""Batch jobs that read inputs, write tables and record their final status."""
