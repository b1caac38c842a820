"""Sources and sinks: landed tables, payload decoding, the fetch job and the history store."""
