"""Model inputs: feature tables, the datasets derived from them, additional features and diagnostics."""
