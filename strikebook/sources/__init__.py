"""Readers and writers for stored tables, raw exchange files, handover CSV files and versioned tables."""
