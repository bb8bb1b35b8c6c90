"""tabstat: tabular statistics, relational reports, model tuning and streaming
feature pipelines expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- reading tables (Parquet, delimited text), catalog registration,
                   column profiles and writing results.
* ``functions`` -- reusable Column expressions (text normalisation, numeric
                   coercion, keyed pseudo-random numbers, design terms).
* ``operators`` -- generic DataFrame operators: contingency tables, grouped
                   summaries, distribution tables, splits and folds, sufficient
                   statistics for linear models, metrics, model reports.
* ``plans``     -- the domain jobs built from those operators (student records,
                   game scores, baseball history, wine, mushrooms, bikes).
* ``streaming`` -- Structured Streaming sources, stateless feature stages and
                   stateful running tallies with restartable sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
