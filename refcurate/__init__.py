"""refcurate: curating master lists and other reference data with Spark.

Operators take and return DataFrames: load and conform edited or outside
tables, clean names and codes, match records across sources with fallback
keys, reconcile editions, derive rule-based flags, measure data quality,
apply ordered inserts and deletes as all-or-nothing snapshots, and export
releases. The bird checklist rules ship as one preset (``refcurate.checklist``).
"""

__version__ = "0.1.0"
