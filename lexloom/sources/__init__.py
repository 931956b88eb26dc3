"""Readers and writers for input tables, the catalogue folder and CSV archives."""
