"""martflow: an online shop's streaming warehouse as Spark DataFrame jobs.

Raw app log lines and database change records go in; typed detail logs,
dimension tables, joined order and payment rows, ten-second visitor, product,
province and keyword statistics, and dashboard reports come out.  Every
operator is a ``DataFrame -> DataFrame`` function, so the same code runs in
batch over landed tables and in Structured Streaming over live topics.

Layout:

* ``sources``   - readers and writers: raw tables, topics (directories), JDBC,
  delimited text, summary sinks.
* ``functions`` - column expressions: JSON schemas, time parsing and
  formatting, text helpers.
* ``operators`` - the warehouse's data work, one module per subject.
* ``plans``     - whole jobs over a folder of raw tables, and the layered
  batch runner.
* ``streaming`` - the continuous forms of the jobs, with checkpoints and
  idempotent batch writes.
"""

__version__ = "0.1.0"
