"""Sources and sinks: input tables, message topics, published tables and idempotent batch tables."""
