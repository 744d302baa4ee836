"""Revenue reports by time, product and location."""
