"""Jobs composed from the operators: the daily prediction run and its slices,
backfills, incremental merges and the report entry points."""
