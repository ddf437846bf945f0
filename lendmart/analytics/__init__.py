"""Estimates, financial calculations and models on top of the star schema."""
