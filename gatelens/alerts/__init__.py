"""Risk scoring, feature attribution and analyst-facing explanations."""
