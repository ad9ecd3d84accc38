"""Forecasts that need no trained model, used as fallbacks and as baselines for the tree models."""
