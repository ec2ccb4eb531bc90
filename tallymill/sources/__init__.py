"""Readers for raw files, and writers for results and keyed tables."""
