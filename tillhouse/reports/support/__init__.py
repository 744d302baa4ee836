"""Reports on deliveries, returns and reviews."""
