"""End-to-end jobs: read, validate and quarantine, compute, publish."""
