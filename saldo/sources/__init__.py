"""Sources and sinks: Parquet extracts, CSV folders and the session catalog."""
