"""Preparing text corpora for language models: filters, near-duplicate search, formatting and
tokenizing.  Nothing else in the library imports this package."""
