"""ML models built on the daily metrics: forecasting, topic classification, segmentation and view inflation detection."""
