"""Pipeline jobs: extract, load, model and check, the daily run of all four, and warehouse maintenance."""
