"""Record sources: stored tables, streams over those tables, and live Kafka brokers."""
