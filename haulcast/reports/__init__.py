"""Read-only reports on source tables, documents and deliveries."""
