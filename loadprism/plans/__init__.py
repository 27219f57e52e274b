"""Composite jobs: whole batch runs, incremental maintenance and entry points."""
