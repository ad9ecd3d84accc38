"""DataFrame transformations that make up the forecasting pipeline."""
