"""DataFrame -> DataFrame building blocks.

filters (recent rows, groups of a least size), joins (row replication), aggregates
(frequency tables, rates, numeric summaries, pivot sums), windows (row numbers,
running totals, lag deltas, moving averages, and bucketed forms for very large
partitions), ordering (paging, per-group top-n),
arrays (unnesting, record expansion), quality (data checks and test reports) and
warehouse (incremental refresh, type-2 history, surrogate keys).
"""
