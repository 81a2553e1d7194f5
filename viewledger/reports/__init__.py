"""Reports on channels, videos and topics, built from the star schema or the daily metrics."""
