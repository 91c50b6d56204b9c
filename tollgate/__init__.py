"""tollgate: quality-gated ingestion of landed REST data into Spark tables.

Landed API calls are resolved (retries, reruns, pages), unnested, typed against
declared table contracts, stamped and written as replaced snapshots or daily
appends. Check suites over the stored tables decide whether dependent loads run.
Analytics and integrity jobs over the loaded tables complete the library.
"""

__version__ = "0.1.0"
