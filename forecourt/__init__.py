"""forecourt: car-dealership analytics, data quality and batch changes on Spark.

The library works on a *snapshot*: a folder holding one Parquet dataset per
table (``cars``, ``profiles``, ``dealers``, ``listings``, ``services``,
``car_services``, ``buyers``, ``car_sales``, ``media``, ``photo_albums``,
``album_media`` and the raw change feed ``profile_feed``).

Layout:

* ``schema``       declared table schemas, enum labels, limits, keys and references
* ``functions``    column expressions: exact money rounding, text rules, calendar months
* ``sources``      typed reads, writes and clustered layouts of the tables
* ``operators``    reusable DataFrame operators (checks, changes, feed merge, ...)
* ``plans``        the reports and jobs, each a function of ``(spark, root)``
* ``streaming``    Structured Streaming jobs over sales and the change feed
"""

__all__ = ["schema"]
