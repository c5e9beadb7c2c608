"""Declared table schemas, table readers and the versioned snapshot store."""
