"""Structured Streaming jobs over the arriving reading feed."""
