"""Sources and sinks: the archive store, feeds, universe, contract specs and the
versioned Parquet/CSV store."""
