"""Structured Streaming jobs that update tables, dashboards and alerts as files arrive."""
