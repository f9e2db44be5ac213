"""Readers and writers: declared input schemas, table loading, SQL and sinks."""
