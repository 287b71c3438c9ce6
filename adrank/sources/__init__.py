"""Sources and sinks: Parquet tables, headed CSV, JSON lines and JDBC."""
