"""Structured Streaming jobs: closed trips, alerts, activity windows, live positions."""
