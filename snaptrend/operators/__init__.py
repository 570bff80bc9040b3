"""Reusable DataFrame operators that the table-level jobs are built from."""
