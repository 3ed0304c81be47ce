"""Daily margin calls: per-deal value changes netted by counterparty, with attribution and controls."""
