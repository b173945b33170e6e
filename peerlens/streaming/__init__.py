"""Incremental jobs on Structured Streaming: document ingest, career totals, season leaders."""
