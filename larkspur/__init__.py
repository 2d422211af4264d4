"""larkspur: Spark jobs for a music-link post stream, a retail invoice warehouse and a loan book.

Every transform is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan and run
aggregations as partial (map-side) plus final stages.  Streaming jobs reuse the same
transforms on streaming DataFrames.

Layout
------
``sources``    reading and writing tables, files, catalog tables, JDBC and topics
``functions``  column expressions (post parsing, link tests, meta-tag extraction, dates)
``operators``  reusable relational building blocks (extreme keys, de-duplication,
               sketches, upserts)
``plans``      the workload transforms: posts, pages and links, retail, loans
``streaming``  Structured Streaming jobs over the message log
``jobs``       one function per named job, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
