"""fareline: cleaning and reporting of metered taxi-trip exports on Spark.

Subpackages: ``functions`` (column builders), ``sources`` (trip tables, monthly
folders, report files), ``operators`` (cleaning, reports, audits, profiles,
requests), ``sinks`` (text, workbook, partitioned tables), ``streaming``
(continuous cleaning and incrementally maintained reports) and ``plans`` (named
jobs with their defaults, and the SQL that states what each returns).
"""
