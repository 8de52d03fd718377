"""tessera: spatial and space-time analytics on Spark DataFrames.

Range, distance and nearest-neighbour queries over point tables, containment
and distance joins, point counts per zone rectangle, and Getis-Ord Gi*
hot-spot detection on a space-time grid. Every operator takes and returns a
lazy DataFrame built from Spark's own expressions, so Catalyst plans it and
the work runs on the executors.
"""

__version__ = "0.1.0"
