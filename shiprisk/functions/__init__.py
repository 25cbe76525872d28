"""Shared column expressions for the business rules: outcomes, rounding, bands, dates and model features."""
