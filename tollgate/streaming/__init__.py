"""Structured Streaming jobs over landed calls: incremental loads and monitors."""
