"""Structured Streaming jobs over the delta arrival batches."""
