"""Structured Streaming jobs that incrementally update warehouse tables as source files arrive."""
