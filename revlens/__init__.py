"""revlens: product-review analytics on Spark.

A library of DataFrame operators and batch/streaming jobs for large
collections of product reviews: profiling and extracting JSON-lines
review files, yearly and per-product rating reports, word frequencies,
data-quality checks, approximate dashboard aggregates, and text models
for sentiment and rating prediction.

Everything runs as Spark SQL / MLlib plans over the caller's session;
only bounded results (vocabularies, model weights, scalar metrics) ever
reach the Spark driver.
"""

__version__ = "0.1.0"
