"""Exact analyses of the clean data: time series, chemistry and the monitoring network."""
