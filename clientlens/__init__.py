"""clientlens: customer analytics on Spark.

Turns raw commerce and marketing exports (customer profiles, order lines,
marketing activities) into per-customer features, lifetime value, RFM
segments, model-based segmentations, personas and campaign audiences. Every
step is a DataFrame transformation, so the same code runs on a laptop and on
a cluster.
"""

__version__ = "0.1.0"
