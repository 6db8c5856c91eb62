"""Sources and sinks: the event feed, JSON files, Parquet stages, the warehouse and report exports."""
