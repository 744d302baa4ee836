"""Approximate metrics computed from bounded-size sketches."""
