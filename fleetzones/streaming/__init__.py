"""Structured Streaming jobs: continuous occupancy with alerts, ingest, live positions."""
