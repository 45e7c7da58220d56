"""Ways telemetry arrives: typed tables, JSON-lines files and queue records."""
