"""Monitoring for running mirrors: consumer lag, delivery latency and send outcomes."""
