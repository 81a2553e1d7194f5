SELECT fact.*, channel_title FROM {fact_projection} fact JOIN {dim_channels} USING (channel_id)
