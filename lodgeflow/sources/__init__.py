"""Sources and sinks: landed CSV files, Parquet tables, JDBC targets, storage."""
