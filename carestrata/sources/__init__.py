"""Readers for landed files, the claims feed, the source registry, and CSV and JSON file contents."""
