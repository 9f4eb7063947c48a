"""Data sources and sinks: table schemas, warehouse storage and CSV sheets."""
