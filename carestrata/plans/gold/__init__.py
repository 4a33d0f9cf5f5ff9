"""Gold tables and reports for analysts: patient claims, spending, trials and clinical outcomes."""
