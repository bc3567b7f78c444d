"""Composed plans: the vehicle search and its batch variants."""
