"""Incremental jobs: feed payloads parsed as they land."""
