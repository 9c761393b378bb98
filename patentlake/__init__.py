"""patentlake: a Spark-native preprocessing and analytics engine for bulk patent tables.

The engine turns raw patent bulk tables (patents, applications, assignees, inventors,
citations, locations and classification rows) into cleaned tables with stable integer
keys, forward-citation counts, inventor locations, per-class rankings and a set of
analytics and data-quality reports.  Every step is a lazy DataFrame transformation, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the joins.

Layout:

* ``sources``   - reading the source tables, zipped TSV ingest, the TSV output dialect,
                  and small storage helpers for publishing outputs.
* ``functions`` - column expressions (patent-number normalisation, utility-id test, ...).
* ``operators`` - generic DataFrame operators (top-k per group, row-position keys,
                  graph algorithms, sketches, merges).
* ``plans``     - the dataset builders, analytics jobs and the whole-build pipeline.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
