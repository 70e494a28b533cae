"""riskloom: credit-risk and fraud analytics as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions shared by every job: text parsing,
  direction flags, safe division, exact ranks and quantiles.
* ``sources`` - reading and writing tables: Parquet, delimited exports,
  spreadsheet folders, landing-folder inventories, append-only result tables.
* ``operators`` - DataFrame-to-DataFrame building blocks: profiling, quality
  checks, cleaning, transaction features, screening, splits, models and
  evaluation.
* ``plans`` - ready-made jobs over a folder of tables, one function per report.
* ``streaming`` - Structured Streaming versions of the transaction jobs.
"""

__version__ = "0.1.0"
