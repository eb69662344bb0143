"""Streaming jobs and the keyed tables they upsert into."""
