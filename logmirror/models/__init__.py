"""Models trained on log records and historical send attempts."""
