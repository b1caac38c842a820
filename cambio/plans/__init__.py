"""Reports and diagnostics over the stored history, raw records and landed payloads."""
