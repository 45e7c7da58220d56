"""Where trip results go: JSON documents, a service, snapshot tables."""
