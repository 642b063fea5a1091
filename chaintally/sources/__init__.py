"""Data sources and sinks: raw files, node RPC responses and the table store."""
