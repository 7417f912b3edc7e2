"""Batch jobs: each reads its inputs from paths, runs a plan and overwrites its output."""
