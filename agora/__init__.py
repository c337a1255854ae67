"""agora: community-activity analytics as Spark jobs.

The package keeps the stored state of a small social network (users, posts,
comments, likes, friendships and a post audit log) as Parquet tables and
offers set-based Spark jobs over them: guarded bulk ingestion of request
feeds, engagement counters with a zero floor, activity reports, account
erasure with an audit log, integrity checks and full-text search, in batch
and as Structured Streaming queries.

Sub-packages:

* ``agora.sources``   - declared schemas, table reading, dataset publishing.
* ``agora.functions`` - column expressions (text folding, tokens, id numbering).
* ``agora.operators`` - DataFrame-to-DataFrame jobs.
* ``agora.plans``     - multi-step jobs (daily ingest, audit, bootstrap).
* ``agora.streaming`` - streaming counterparts of the batch jobs.
* ``agora.jobs``      - one ``(spark, root)`` entry per job for the command line.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
