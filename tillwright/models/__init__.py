"""Revenue, fraud and segmentation models.

Each model is fitted from Spark aggregates over the full dataset and represented as a small parameter table whose size
is independent of the data. Scoring uses plain Spark SQL and is the same for batch and streaming.
"""
