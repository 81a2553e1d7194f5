SELECT * FROM {fact_projection} QUALIFY snapshot_date = max(snapshot_date) OVER ()
