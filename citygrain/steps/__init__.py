"""Standalone queries for each step of the batch jobs, used to inspect intermediate results."""
