"""Compacted tables that support incremental upserts by rewriting only the affected parts.

All snapshot types are copy-on-write, so reading one is a plain scan:

- `keyed`: the latest row per key, hash-bucketed by key.
- `contested`: adds a deduplication rule; hash-bucketed by match key, with duplicates stored beside the retained row.
- `numbered`: adds sequential ids from 1 to N; range-partitioned by arrival order.

The last two look up rows through an index that is hash-bucketed by key; see `indexed`.
"""
