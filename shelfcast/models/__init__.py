"""The gradient-boosted tree ensemble, its reports, and auxiliary models."""
