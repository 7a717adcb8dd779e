"""Readers for the input tables and for archives of raw CSV files."""
