"""Risk measures for open positions: Greeks, stress scenarios and value at risk."""
