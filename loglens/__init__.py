"""loglens: web-server access-log analytics on Spark.

The package reads access logs (plain text, tables of lines, or ZIP archives),
profiles and screens their columns, turns raw log fields into a typed request
table, stages that table, and computes traffic metrics, exactly or with
bounded-memory sketches, in batch or as a stream.

Layout:

* ``loglens.functions`` -- ``Column -> Column`` building blocks (line split,
  field parsing).
* ``loglens.operators`` -- ``DataFrame -> DataFrame`` operators (cleaning,
  profiling, metrics, sketches, line quality).
* ``loglens.sources`` -- readers and writers (log lines, archives, staging,
  JSON report, JDBC).
* ``loglens.plans`` -- whole jobs composed from the above, plus one function
  per named query taking ``(spark, tables_dir)``.
* ``loglens.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
