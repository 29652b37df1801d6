"""Exact and approximate statistics that complement the region averages."""
