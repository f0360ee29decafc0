"""ledgerline: a Spark-native retail sales warehouse.

Raw CRM and ERP feeds are loaded into a bronze layer, cleansed into a silver
layer and published as a gold star schema (two dimensions and one fact).
Exploration, trend, segmentation and report queries, data-quality checks and a
few learned models run on top, all as DataFrame-to-DataFrame functions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
