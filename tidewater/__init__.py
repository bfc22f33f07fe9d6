"""tidewater: batch ELT and time-series operators for daily market bars and web sessions.

Everything is expressed with the Spark DataFrame API so that Catalyst plans the
work and it runs unchanged from a laptop to a large cluster:

* ``functions``  column expressions: symbol normalization, lenient number and
  wall-clock timestamp parsing, quote-aware CSV field splitting.
* ``sources``    readers that turn landed data (feed lines, wide fetches, JSON
  responses, CSV lines, watchlists) into typed DataFrames.
* ``operators``  relational building blocks: joins, keyed counts, de-duplication,
  upserts and merges, data-quality checks, type-2 history, forecasting, sketches.
* ``sinks``      versioned table publishing and the record of loaded files.
* ``plans``      the end-to-end jobs composed from the operators.
* ``streaming``  Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
