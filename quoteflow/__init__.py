"""Delivery-order analytics on Spark.

Prices orders from product, store and neighborhood-distance tables, allocates
shared per-product stock, keeps a two-row log per quote, and reports on the
logs: orders and quotes per minute, per-store figures, the most-rejected
products and the busiest regions.

Layout:

* ``sources``   -- table readers with declared schemas, CSV logs, ingest jobs.
* ``functions`` -- column expressions (pricing, time labels, time ranges).
* ``operators`` -- DataFrame -> DataFrame building blocks (graph, pricing,
  stock allocation, decisions, reports).
* ``plans``     -- end-to-end jobs that read a table folder and return or
  write results.
* ``streaming`` -- Structured Streaming versions of ingest, pricing, stock
  allocation and per-minute counts.
"""
