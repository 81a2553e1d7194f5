WITH stored AS (SELECT max(snapshot_date) - 2 AS reopened FROM {fact_projection over earlier_raw})
SELECT fact.* FROM {fact_projection} fact JOIN stored ON reopened IS NULL OR snapshot_date >= reopened
