"""Table schemas, readers and writers: Parquet base tables, CSV exchange,
the versioned warehouse, the score table and the model-run registry."""
