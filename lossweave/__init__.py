"""lossweave: stochastic loss reserving over whole portfolios of development triangles, on Spark.

Loss triangles (cumulative reported and paid claims by accident year and development lag) are
turned into validated cell tables, a Bayesian cross-classified lognormal model is fitted to every
segment in parallel, and every cell is scored under every posterior draw with native DataFrame
expressions.  Results are plain DataFrames that can be written as Parquet or Spark tables.

Subpackages:

* ``sources``   -- readers and writers: wide triangles, premium, bordereau text, the claims ledger,
                   and the tables a fit is stored in.
* ``functions`` -- Column expressions: normal densities and distribution functions, keyed noise.
* ``operators`` -- DataFrame-to-DataFrame steps: cells, development, scoring, draws, quantiles, fits.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` -- the ledger-to-cells job as a restartable Structured Streaming query.
"""

__version__ = "0.1.0"
