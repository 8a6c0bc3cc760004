"""eventlens: windowed analytics over shop event logs, message topics and text feeds on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions.  The same
functions serve batch jobs over landed tables and Structured Streaming jobs over
arriving files or topics; only ranking and sinks need a stream-specific form.

Packages:

* ``eventlens.sources``   - typed readers for the landed tables, CSV-line and JSON-message validation
* ``eventlens.functions`` - column expressions (event time, window ends, tokenising, JSON rendering)
* ``eventlens.operators`` - reusable building blocks (windowed aggregation, top-N, lateness, pairing, capping)
* ``eventlens.plans``     - the named batch jobs, each a function of (spark, base_dir)
* ``eventlens.streaming`` - the continuous versions of the jobs, checkpointed and restartable
* ``eventlens.sinks``     - table, text, topic and key-value writers
"""

__version__ = "0.1.0"
