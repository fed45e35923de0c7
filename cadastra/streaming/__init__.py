"""Structured Streaming loaders: snapshots as deliveries arrive, archives as they land."""
