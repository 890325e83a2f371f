"""Convert clinical tables in the OMOP Common Data Model into GA4GH Phenopacket v2 documents.

Every step is a DataFrame-to-DataFrame transform built from Spark's own expressions, so one
plan serves a single patient or a whole population:

* ``sources``    read the clinical tables into fixed, typed schemas (files or JDBC).
* ``functions``  column expressions: compact term ids, number parsing, time handling, JSON.
* ``operators``  lookups, recodes, joins and aggregations that make up the conversion.
* ``plans``      whole jobs: document export, incremental refresh, data-quality reports.
* ``streaming``  Structured Streaming versions of the measurement and visit jobs.
"""

__version__ = "0.1.0"
