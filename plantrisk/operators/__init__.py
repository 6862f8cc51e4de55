"""Reusable operators over any DataFrame: ordered list roll-ups, latest-per-key selection, batch
deduplication, keyed table diffs, connected components and size-checked broadcast lookups."""
