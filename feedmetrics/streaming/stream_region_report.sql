SELECT region, route AS file_index, total_visitors, store_count, avg_visitors FROM regions
