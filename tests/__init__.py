"""Tests for the library. All channels, videos, API calls and keys are synthetic."""
