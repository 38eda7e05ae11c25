"""Sources and sinks: declared-schema table reads, the raw feed, vote posts,
and the Parquet-backed tweet store and vote table."""
