"""Batch jobs that compose sources, operators and sinks, and define their rerun behavior."""
