"""Warehouse models: the domain steps built from the general operators."""
