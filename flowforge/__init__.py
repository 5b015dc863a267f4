"""flowforge: Spark jobs for cleaning, rebalancing and classifying large, heavily imbalanced flow tables.

Modules:
    sources    reading raw captures and project tables, writing partitioned reports
    functions  column expressions shared by the jobs (seeded draws, text rules, skew-safe ranks)
    operators  DataFrame-to-DataFrame building blocks (cleaning, splitting, scaling, PCA,
               neighbour join, rebalancing, models, metrics, model selection, analytics)
    plans      end-to-end jobs that read tables and return report DataFrames
    streaming  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
