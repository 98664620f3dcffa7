"""Writers for the result tables: task partitions, insert-missing, versions."""
