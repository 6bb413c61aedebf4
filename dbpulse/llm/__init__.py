"""Preparation of text corpora for language-model training: extraction, scans, duplicates, encoding."""
