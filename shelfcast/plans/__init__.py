"""Batch jobs that manage stored tables: ingestion, preparation, training, forecasting and maintenance."""
