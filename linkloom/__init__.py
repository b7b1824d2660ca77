"""linkloom: web-crawl link analytics on Spark.

Archive records become page links, links become a host-level table labelled
with a country, a content category and an advertising flag, and that table
feeds country, category and advertising metrics. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

from pyspark import cloudpickle as _cloudpickle

# Python stages (HTML parsing, archive reading) run inside Spark tasks. Pickling
# this package by value lets executors run them without installing it first.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["__version__"]
__version__ = "0.1.0"
