"""Build a validated plan from a mirror job's arguments and settings before any data is processed."""
