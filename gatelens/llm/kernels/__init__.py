"""NumPy routines that a task applies to its share of the rows."""
