"""Operators for preparing text corpora: quality, language, duplicates, privacy and packing."""
