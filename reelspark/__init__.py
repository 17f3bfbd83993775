"""reelspark: Spark-native analytics for film catalogues and the edit streams that mention them.

Layers:

* ``sources``   -- fixed-schema readers and writers for the catalogue tables and lookup logs.
* ``functions`` -- reusable column expressions (blank handling, list splitting, page-name keys,
  text cleaning, section extraction).
* ``operators`` -- general DataFrame-to-DataFrame operators that take column names and thresholds
  (deduplication, orphan checks, profiling, top-k, distributed positions, distributions, pair
  effects, binning).
* ``plans``     -- the film-catalogue recipes built from those operators, with their defaults.
* ``streaming`` -- feed parsing, entity matching and watermarked window alerts, usable on batch
  and streaming frames alike.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
