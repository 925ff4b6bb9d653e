"""Operators that prepare text corpora for model training: filtering, deduplication, mixing and encoding."""
