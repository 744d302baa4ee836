"""Reports on web sessions and cart activity."""
