"""Structured Streaming jobs: click-stream de-duplication, incremental marts,
windowed counts, sessions, stock, loyalty, cart upserts and feeds."""
