"""Warehouse tables and the jobs that refresh them: silver, facts, dimensions, summary and checks."""
