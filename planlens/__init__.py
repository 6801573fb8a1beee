"""planlens: sales and operations planning reports as Spark DataFrame jobs.

Layers, each a set of pure ``DataFrame -> DataFrame`` functions:

* ``sources``   – declared schemas for the raw tables, the staged sources
  derived from them, and atomic publishing of results.
* ``operators`` – the fiscal-calendar window, product and channel
  dimensions, the thirteen plan/actual/stock metrics, the wide assembly,
  data-quality audits and generic table utilities.
* ``functions`` – Column-level helpers: KPI ratios, channel expansion,
  URL splitting.
* ``plans``     – the marts (monthly, weekly, forecast trend), report
  requests (hierarchy roll-up, submission history), incremental refresh
  and runnable jobs taking ``(spark, data_dir)``.
* ``streaming`` – exactly-once stream ingest of the sell-out feed.
"""

__version__ = "0.1.0"
