"""Operators that prepare text corpora for training: search, deduplication, filtering, mixing and packing."""
