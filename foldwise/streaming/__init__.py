"""Structured Streaming versions of the study's incremental jobs.

Sources are folders that receive Parquet files; each stream reads with a fixed schema and
keeps its progress in a checkpoint folder, so a stopped query restarts where it left off
without losing or repeating rows.
"""
