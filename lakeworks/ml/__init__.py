"""Regression models, data preparation and drift monitoring."""
