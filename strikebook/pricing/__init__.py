"""Option valuation, Greeks, and comparison of traded premiums with the model."""
