"""Transformations that clean the twelve raw tables into typed, enriched tables."""
