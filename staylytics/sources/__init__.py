"""Table schemas, readers, parameterised scans, the cleaning load and sinks."""
