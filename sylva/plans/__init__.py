"""Named jobs over a data set folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet data set per table (``specimens.parquet``,
``requests.parquet`` and so on). Jobs that write models or tables put them
under the session's checkpoint folder (see :mod:`sylva.sources.storage`).
"""
