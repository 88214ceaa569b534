"""linecraft: Spark jobs that turn raw text lines into typed tables and reports.

Three families of jobs share one package:

* web access logs (Common/Combined Log Format) -> typed request records and
  traffic, error and size reports;
* plain-text books -> cleaned words, counts, rankings, line numbering and
  word indexes;
* weekly case-count CSV exports -> typed weekly records and month-of-year
  averages.

Everything is expressed with the DataFrame API and built-in SQL functions so
that Catalyst can prune, push down and code-generate the work, and so that it
runs unchanged on a cluster.  The layout is:

``sources``    explicit schemas, batch and stream readers, text writers
``functions``  Column -> Column building blocks (parsers, cleaners)
``operators``  DataFrame -> DataFrame operators
``plans``      named jobs: (spark, input folder) -> DataFrame
``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
