"""Algorithms on the similar-product graph."""
