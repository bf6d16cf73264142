"""Batch jobs that compose operators, write tables to a namespace, and are safe to rerun."""
