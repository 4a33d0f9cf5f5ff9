"""Machine learning models trained on the tables. Each model is saved and then reloaded for scoring."""
