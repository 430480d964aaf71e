"""Batch jobs that write outputs: backfills, loads and the dashboard refresh."""
