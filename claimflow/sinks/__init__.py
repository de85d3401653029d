"""Writers. Plain Parquet has no transactions, so every writer replaces whole partitions or files and
assumes one writer per table at a time."""
