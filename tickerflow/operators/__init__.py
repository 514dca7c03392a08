"""DataFrame operators: joins, batches, keys, merges, the star schema and analytics."""
