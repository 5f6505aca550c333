"""Structured Streaming jobs over the training logs and case deliveries."""
