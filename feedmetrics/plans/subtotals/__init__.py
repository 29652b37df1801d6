"""Compute and merge subtotals: pre-aggregated visitor totals and record counts."""
