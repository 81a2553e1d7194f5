SELECT * EXCLUDE (problem) FROM {detail_items} WHERE problem IS NULL
