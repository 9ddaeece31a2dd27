"""Exact distributed primitives that stay parallel under heavy key skew."""
