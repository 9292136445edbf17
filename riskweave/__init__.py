"""riskweave: explainable loan-default modelling on Spark.

The package rolls an applicant's credit history up into one row of features,
learns preprocessing from training rows only, fits logistic, boosted-tree and
segmented models with Spark ML, and explains every score, all as DataFrame
jobs that scale with the input tables.
"""

__version__ = "0.1.0"
