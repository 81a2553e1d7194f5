SELECT * EXCLUDE (answer) FROM {walked_pages}
