"""Structured Streaming entry points that incrementally update warehouse tables as files land."""
