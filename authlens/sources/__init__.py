"""Sources and sinks: Parquet, text logs, CSV, relational databases, and the table store."""
