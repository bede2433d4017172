"""marketpanel: daily crypto-market analytics as Spark DataFrame jobs.

The package turns landed market data (API payloads, raw snapshot rows and
daily history rows) into deduplicated, validated price, asset and metrics
tables, and derives the analytical reports and chart datasets from them.

Layout:

* ``sources``    read and write landed tables, payloads, CSV and stored tables
* ``functions``  reusable column expressions (percent change, bands, weeks)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      end-to-end jobs that take a Spark session and a data folder
* ``streaming``  Structured Streaming and incremental loaders
"""

__version__ = "0.1.0"
