"""Operators that filter, deduplicate, score and encode crawled text to prepare LLM training data.

Nothing else in the library depends on this package.
"""
