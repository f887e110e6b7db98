"""sparkloom: word counting, nearest-neighbour and model jobs, keyed table changes,
grade upserts and raster labelling, written as Spark DataFrame jobs.

Sub-packages:

- ``sources``: explicit-schema readers and writers (tables, text files, versioned
  table folders, saved models).
- ``functions``: column expressions reused by many jobs (tokens, number formats,
  seeded split buckets, vector distances, JSON string literals).
- ``operators``: DataFrame-to-DataFrame jobs, grouped by subject.
- ``plans``: jobs bound to the project's tables, one function per named query,
  each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the word count and grade upsert.
"""

__version__ = "0.1.0"
