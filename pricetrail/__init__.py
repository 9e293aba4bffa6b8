"""pricetrail: marketplace promotion pages to a deduplicated price history, on Spark.

Captured offer pages are split into product cards, normalised into offers,
cut to the pages a collection run really visits, deduplicated within each run,
filtered to real discounts and merged without duplicates into a price history
keyed by item and price. Reports, health checks and streaming ingest read that
history. Every step is a DataFrame transformation; only the HTML card splitter
runs Python on the executors.
"""

__version__ = "0.1.0"
