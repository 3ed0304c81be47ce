"""Counterparty network analysis: ownership groups, default contagion, centrality and netting circles."""
