"""Continuously maintained tables (Structured Streaming)."""
