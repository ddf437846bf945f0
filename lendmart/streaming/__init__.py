"""Structured Streaming jobs that update the warehouse as files arrive."""
