"""Data ingestion: rosters, the video service and the landing folder."""
