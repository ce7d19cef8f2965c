"""Read-only reports. Each takes ``(spark, source)`` and returns a DataFrame.

Conventions shared by all reports:

* *Line revenue* sums ``quantity * unit_price``; *billed revenue* sums ``invoice.total``.
* A *market* is a billing country; a customer's *home country* is the one in their profile.
* Strings are compared by exact match, and nulls form their own group.
* The as-of date is the latest invoice date in the data, never the current date.
* Ratios use exact arithmetic and are rounded half away from zero.

Each module's companion ``<module>_sql.py`` holds the DuckDB reference queries used by the tests.
"""
