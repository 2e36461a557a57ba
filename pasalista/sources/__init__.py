"""Sources and sinks: declared schemas, table readers and the predictions store."""
