"""Preparing text corpora for language-model training: de-duplication, scans, tokens."""
