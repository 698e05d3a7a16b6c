"""Operators that prepare text for language-model training: deduplication, quality and
toxicity scores, source mixing, tokenising and search."""
