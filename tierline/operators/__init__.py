"""DataFrame transformations shared across jobs.

All are designed for skewed data, where one key or one set of duplicates may account for a large
fraction of the rows: groups are pre-aggregated before the shuffle or split across many tasks.
"""
