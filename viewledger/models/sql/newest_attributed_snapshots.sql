SELECT * FROM {attributed_snapshots} QUALIFY snapshot_date = max(snapshot_date) OVER ()
