"""Stored tables that ingest late-arriving, reissued and revised data without a full rebuild."""
