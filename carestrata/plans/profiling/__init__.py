"""Raw data profiling: value distributions, completeness and schema variation."""
