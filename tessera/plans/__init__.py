"""Ready-made jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``trip_records``, ``zone_rects``, ``landmarks``, ``point_lines``,
``query_batch``) and returns a lazy DataFrame, so callers decide when and where
the result is computed.
"""
