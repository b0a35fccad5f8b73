"""opslake: operations analytics as Spark DataFrame jobs.

Access-log ETL and traffic reports, object-store inventory histograms,
metric density rollups, key-value retention statistics, captured-request
decoding, infrastructure and permission audits, wide-column state and
daily partition backfills -- all expressed with Spark's own operators so
Catalyst and the shuffle do the heavy lifting.
"""

__version__ = "0.1.0"
