"""Named staging and gold models built on the stored silver tables, and their data tests."""
