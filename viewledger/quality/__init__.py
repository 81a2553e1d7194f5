"""Data quality: mart checks, source freshness, and audits of loaded data."""
