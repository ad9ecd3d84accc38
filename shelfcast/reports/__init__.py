"""Reports for planners and data stewards, computed from sales data without a fitted model."""
