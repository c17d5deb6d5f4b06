"""The partitioned Parquet history store and exports."""
