"""Structured Streaming forms of the refresh and of the live reports.

Every stream reads raw envelopes from Parquet files as they land, keeps its progress in a
checkpoint and writes each micro-batch under its batch id, so a replayed batch rewrites
exactly what it wrote before: a stop and restart neither loses nor double counts rows.
"""
