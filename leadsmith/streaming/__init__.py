"""Streaming jobs that watch a directory for new Parquet files and count each row exactly once across restarts."""
