SELECT * FROM {fact_projection over raw_of_listed_channels}
