"""Operators for preparing language-model training text: deduplication, language identification,
scoring, mixing, scanning and tokenisation of document tables."""
