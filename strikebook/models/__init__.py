"""Fitted models: volatility forecasts, return factors, counterparty segments and cancellation risk."""
