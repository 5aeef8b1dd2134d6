"""Readers for raw inputs and writers for results and intermediate tables."""
