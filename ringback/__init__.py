"""ringback: call-record analytics on Spark.

The package turns decoded telephone signalling into a call table, loads field
dumps into it with data-quality counters, and finds calls that closely follow an
earlier call between two numbers that call each other ("change of direction"
calls), so they can be counted, exported or filtered out.

Layout:

* ``functions``  -- column expressions (number normalisation, time conversion,
  release-cause decoding, dump-line parsing, pair keys).
* ``sources``    -- schemas, table readers, dump directories and the load ledger.
* ``operators``  -- DataFrame -> DataFrame transforms (messages, cleaning,
  detection, reports, graph and approximate summaries).
* ``plans``      -- jobs that write: loads, reloads, exports, table layout.
* ``streaming``  -- Structured Streaming versions of ingest and detection.
"""

__version__ = "0.1.0"
