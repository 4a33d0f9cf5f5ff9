"""Typed, deduplicated tables of claims, patients, trials and clinical events."""
