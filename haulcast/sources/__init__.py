"""Data sources and sinks: the warehouse, persisted state and the outbox."""
