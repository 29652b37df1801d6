"""Record delivery by route, route load metrics and load balancing."""
