"""Output sinks: batch delivery, hubs, and Parquet tables with atomic commits."""
