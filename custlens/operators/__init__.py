"""Reusable DataFrame transforms: ranking, look-ahead, runs, as-of pairing,
calendar series, bucketed interval joins, partitions of bounded size."""
