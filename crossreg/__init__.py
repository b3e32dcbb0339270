"""Registry cross-matching on Spark.

Ingests return archives of administrative registries, lands them as typed
tables, and runs the cross-matching reports (asset holders, eligibility
screening, registry coverage) as distributed Spark jobs.

Packages
--------
catalog      table and member catalog: columns, types, null markers, layouts
functions    column expressions: code-page decoding, field parsing, typing, labels
sources      landed tables, archives, extracted folders, raw lines, fixed-width files
operators    key bit masks, asset holders, screening, coverage and totals, profiles
plans        reports, ingest queries, landing and end-to-end jobs, each ``(spark, root)``
streaming    continuous, restartable landing of archives
sinks        TSV, Parquet and archive-partitioned writers
"""

__version__ = "0.1.0"
