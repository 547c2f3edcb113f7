"""Spark jobs that turn raw music play logs into validated tables, reports and serving-layer metrics."""

__version__ = "0.1.0"
