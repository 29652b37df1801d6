"""The region report, its counters, and variants of its metrics."""
