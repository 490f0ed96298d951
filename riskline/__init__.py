"""Spark-native credit-risk analytics.

The package cleans and pseudonymises loan applications, loads them into a validated
star schema, trains and evaluates a default classifier with MLlib, scores, prices and
explains applications in batch or as streams, and reports portfolio KPIs, risk
distributions and vintage curves.

Layout:

* ``functions``  column expressions (privacy masks, scorecard, money casts, checks)
* ``sources``    explicit-schema readers, JDBC access and the versioned star store
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      runnable jobs that read a folder of tables and return a DataFrame
* ``streaming``  Structured Streaming versions of the loading and reporting jobs
"""

__version__ = "0.5.0"
