"""Sources and sinks: CSV and Parquet readers, raw school files, atomic Parquet publishing."""
