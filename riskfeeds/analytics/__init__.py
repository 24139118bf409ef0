"""Risk analytics that transform raw feed lines into result tables."""
