"""Data sources: stored tables, message topics, stream replays and synthetic listings."""
