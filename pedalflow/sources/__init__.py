"""Declared schemas, table readers, monthly file readers, stream readers and sinks."""
