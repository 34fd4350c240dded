"""Batch recovery jobs: backfills, redrives, repairs and consumer position rebuilds."""
