"""Equity market data: cleaned daily closes, volatilities, anomalies and correlations."""
