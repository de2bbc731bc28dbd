"""Training data preparation for language models: filtering, deduplication, mixing, packing and search.

Nothing else in the library imports this package.
"""
