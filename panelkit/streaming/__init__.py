"""Household spending and the index kept current over a stream of purchase lines."""
