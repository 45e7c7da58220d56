"""DataFrame-to-DataFrame operators over telemetry events."""
