"""gradeworks: assessment-data analytics as Spark DataFrame jobs.

Raw mark uploads are validated and quarantined, kept as an append-only
version history, graded under the warehouse policy and summarised into
reporting tables.  Score, roster and notification changes are applied as
set-based batch (or streaming) jobs instead of one request at a time.
"""

__version__ = "0.1.0"
