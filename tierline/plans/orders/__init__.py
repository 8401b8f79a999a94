"""Web orders: a partitioned table with updates, schema evolution, versioning and compaction."""
