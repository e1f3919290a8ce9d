"""martwright: order and supply-chain reports on Spark.

Subpackages:

- ``sources``: typed scans of the raw Parquet tables and the stored-schema check.
- ``functions``: column builders for strict dates and exact money measures.
- ``operators``: joins, the five reports, quality profiles and breakdowns.
- ``plans``: storing and publishing reports, shared work folders, runnable jobs.
- ``streaming``: keeping reports current while raw files arrive.
"""
