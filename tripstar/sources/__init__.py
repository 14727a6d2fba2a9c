"""Sources and sinks: Parquet and CSV scans, landed CSV lines, catalog tables,
CSV and JDBC sinks."""
