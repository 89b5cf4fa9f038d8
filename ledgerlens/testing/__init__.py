"""Helpers to compare a job's result with a plain-SQL statement of it."""
