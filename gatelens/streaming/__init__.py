"""Structured Streaming jobs.

Each job stores its outputs, state and checkpoint under one directory. Restarting a job on that
directory resumes where it stopped, without losing or duplicating rows.
"""
