"""Readers, declared schemas, feed mappings and table sinks."""
