"""Readers with declared schemas, the dataset catalog, case validation and the sinks."""
