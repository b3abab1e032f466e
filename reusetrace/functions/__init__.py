"""Column expressions and array utilities for Arrow tasks."""
