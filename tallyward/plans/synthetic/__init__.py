"""Synthetic and shuffled bank data for testing rules and loads without real customer records."""
