"""Structured Streaming jobs over live rating traffic."""
