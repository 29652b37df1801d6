SELECT region, total_visitors, store_count, avg_visitors, route, is_known_region FROM regions
