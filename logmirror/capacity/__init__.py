"""Capacity planning and tuning: load, packet and batch settings, compression and rate limits."""
