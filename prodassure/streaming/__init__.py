"""Structured Streaming jobs that keep the assurance tables current as returns arrive."""
