"""atelier: retail analytics for a fashion shop, built on Spark SQL.

Every job is a function from DataFrames to a DataFrame so that Catalyst
plans the whole lineage; ``atelier.sources`` reads and conforms the raw
shop tables, ``atelier.functions`` holds reusable column expressions,
``atelier.operators`` holds reusable distributed building blocks, and
``atelier.plans`` / ``atelier.streaming`` hold the batch and streaming jobs.
"""

__version__ = "0.1.0"
