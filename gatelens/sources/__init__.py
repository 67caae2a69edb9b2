"""Schemas, readers and writers for every data format that the jobs exchange."""
