"""Structured Streaming jobs that incrementally update reuse tables as files arrive."""
