"""Reports for the sales, marketing, support and inventory teams, built on the cleaned tables."""
