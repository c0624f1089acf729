"""Models trained on the tables. Predictions are reported for held-out rows."""
