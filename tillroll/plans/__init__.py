"""Batch jobs that read input tables, apply operators and write the results."""
