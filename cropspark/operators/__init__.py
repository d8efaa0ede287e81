"""Reusable DataFrame operators that the named jobs are built from."""
