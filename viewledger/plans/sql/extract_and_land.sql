SELECT * EXCLUDE (execution_date) FROM {extract_snapshot}
