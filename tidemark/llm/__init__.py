"""Operators for preparing language-model training corpora: clean, filter, deduplicate, mix, encode."""
