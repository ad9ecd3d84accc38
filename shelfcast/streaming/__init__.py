"""Structured Streaming jobs on the live sales feed."""
