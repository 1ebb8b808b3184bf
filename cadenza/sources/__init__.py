"""Sources and sinks: raw Parquet inputs, landed JSON lines and warehouse tables."""
