"""Point-in-time behavioural features, computed per event from its entity's history."""
