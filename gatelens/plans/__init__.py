"""Batch jobs. Each takes its inputs and output locations and writes its results."""
