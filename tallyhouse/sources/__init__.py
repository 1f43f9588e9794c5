"""Sources and sinks: export files, Parquet datasets, rejected records and the warehouse."""
