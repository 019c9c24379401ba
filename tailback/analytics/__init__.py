"""Reports on congestion, the road map and feed data quality."""
