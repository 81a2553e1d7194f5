"""Transformations for the model layers: raw to staging, daily metrics and the star schema."""
