"""shopflow: a PySpark analytics engine for web-shop clickstream and sales data.

The package turns raw browser events, IP geolocation snapshots and crawled product
payloads into a star schema (staging, dimensions, one sales fact, four marts), and
runs the enrichment jobs around it: IP geolocation by range join, a product
catalogue derived from browsing, product naming from URLs and pages, landing-file
loading in batch or as a stream, exports, and data-quality reports.

Layout:
  functions/  column expressions (JSON scalars, prices, text, IPv4, calendar)
  operators/  DataFrame -> DataFrame transformations
  sources/    table readers, landing-file parsers, writers
  plans/      jobs that read tables from a folder and return DataFrames
  streaming/  Structured Streaming loaders for arriving files
"""

__version__ = "0.1.0"
