"""Forecasting models fitted to many series in parallel, and tools built on their predictions."""
