"""Inventory reports on historical stock levels and days of cover."""
