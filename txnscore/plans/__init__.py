"""Batch jobs. Each takes paths, exchanges data with other jobs only through files and is safe to rerun."""
