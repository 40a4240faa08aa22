"""tessera: spatial layers, cells, tiles and spatial joins as plain Spark DataFrame plans.

Geometry arrives as WKT (or ``lon,lat``) text, is parsed and validated by column
expressions into ordinary struct/array columns, and every query runs as a Spark plan:
cell equi-joins for candidates, higher-order-function kernels for the exact test,
window functions for ordering problems and Structured Streaming for live fixes.
"""

__version__ = "0.1.0"
