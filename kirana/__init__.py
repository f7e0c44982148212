"""kirana: retail data cleaning, warehousing and reporting on Apache Spark.

The package turns messy retail landing data (customer, product and sales feeds,
a nested product catalog and warehouse staging extracts) into trustworthy
tables and reports.  Everything is expressed as DataFrame functions so that
Catalyst plans the work and Spark distributes it.

Layout:

* ``functions``  - column expressions (trimming, phones, dates, numbers, labels)
* ``sources``    - readers for the landed feeds and the catalog, and the table store
* ``operators``  - reusable table operators (dedupe, dense keys, upsert, audits, ...)
* ``plans``      - the cleaning, loading, warehouse, catalog and reporting jobs
* ``streaming``  - Structured Streaming versions of the sales and review jobs
* ``jobs``       - one function per named job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
