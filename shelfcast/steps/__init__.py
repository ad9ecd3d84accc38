"""Standalone queries for each step of the forecast pipeline.

The jobs combine their steps into a few query plans, so intermediate results cannot be inspected. To help
debug a forecast, these queries return the full output of a single step, using the same operators as
the jobs.
"""
