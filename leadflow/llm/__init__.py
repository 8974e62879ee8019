"""Operators that prepare text for training language models: similarity search and joins,
cleaning, deduplication, quality scoring, mixing, page extraction and tokenisation."""
