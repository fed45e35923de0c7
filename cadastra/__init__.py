"""Spark-native warehouse for monthly company-registry deliveries.

The package turns monthly deliveries of a national company registry into
one consolidated "lead" row per active establishment, keeps an insert-only
monthly snapshot history, and answers paged searches over it.  Every step is
a DataFrame job: reads and writes sit at the edges, the middle is lazy.

Sub-packages:

* ``sources``    readers: registry tables, headerless CSV families, ZIP
                 archives, stored WebDAV listings.
* ``functions``  column expressions shared by the jobs.
* ``operators``  DataFrame -> DataFrame building blocks (lead build,
                 lookups, key checks, search, reports, manifests).
* ``plans``      jobs that read and write warehouse tables (month load,
                 backfill, refresh) and the named query entry points.
* ``streaming``  Structured Streaming versions of the loaders.
"""

__version__ = "0.1.0"
