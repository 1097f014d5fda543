"""Sources and sinks: stored chain tables, JSON-RPC ingestion, uploaded label files."""
