"""Query plans: reports, ingest queries and end-to-end jobs, each taking (spark, root)."""
