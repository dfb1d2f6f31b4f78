"""Preparation of text corpora for training: deduplication, filtering, mixing, encoding, sharding."""
