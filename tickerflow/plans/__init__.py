"""Jobs: each public function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
(star tables, CSV exports, stream sinks) use a fresh folder under the
session's checkpoint directory unless the caller passes one.
"""
