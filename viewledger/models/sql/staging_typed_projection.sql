SELECT * EXCLUDE (raw_payload, reason) FROM {classified_raw} WHERE reason IS NULL
