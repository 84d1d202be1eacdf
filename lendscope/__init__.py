"""lendscope: credit-portfolio analytics on Spark.

The library turns a table of lending facilities into data-quality profiles,
default-rate segmentations, engineered risk features, probability-of-default
models with their validation and explanations, and the portfolio reports a
credit-risk team publishes (vintages, pricing, concentration, IFRS 9
provisions).  Every operator takes and returns Spark DataFrames, so the work
runs distributed and Catalyst sees one lazy plan per report.
"""

__version__ = "0.1.0"
