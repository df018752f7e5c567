"""basketlens: purchase-event analytics on Spark.

The package turns raw purchase events (CSV text lines from a stream or from
day directories) into a day-partitioned warehouse table, tags purchases with
a country by matching IPv4 addresses to CIDR network blocks, and answers the
shop's ranking questions (top categories, top products per category, top
countries by money spent) as DataFrame plans.

Layout:

* ``functions``  -- column expressions: IPv4/CIDR parsing, event-line parsing,
  UTC time helpers.
* ``operators``  -- reusable DataFrame operators: the bucketed CIDR range join,
  top-k helpers, size-checked broadcast, interval sweeps.
* ``sources``    -- readers and writers: project tables, CSV with declared
  schemas, landed day directories, fully quoted CSV, JDBC.
* ``plans``      -- the queries and jobs, each a function from DataFrames (or a
  data folder) to a DataFrame.
* ``streaming``  -- Structured Streaming ingest and running aggregates.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
