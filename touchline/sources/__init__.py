"""Readers for the delivery feeds: the staged feed tables and the delivered CSV files."""
