"""Preparing text for training language models: cleaning, filtering, deduplication and tokens."""
