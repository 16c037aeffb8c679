"""Operators that clean, deduplicate and package text corpora for training."""
