"""Structured Streaming jobs that update the lake's layers as invoice lines arrive."""
