"""shelfscope: retail point-of-sale analytics on Spark.

Operators take and return DataFrames; jobs in :mod:`shelfscope.plans.jobs`
read a folder of tables and run one report each.
"""

__version__ = "0.1.0"
