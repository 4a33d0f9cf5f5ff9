"""Data quality checks, quarantines and monitors that identify bad source data and where rows are dropped."""
