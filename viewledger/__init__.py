"""Spark pipeline that loads daily API snapshots of cumulative video counters into a validated star schema."""
