"""Rule-based detectors for the seven attack patterns, and follow-up investigations."""
