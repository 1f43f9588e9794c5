"""Batch jobs that modify a warehouse. Each publishes its changes in a single atomic commit."""
