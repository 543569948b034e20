"""Batch jobs. Each ``run`` takes its input DataFrames and publishes a versioned output."""
