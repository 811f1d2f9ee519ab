"""Call-centre analytics on Spark.

Daily call exports are filed into a month-partitioned lake (Bronze, Silver,
Gold), classified per call, summed per reporting key and published to a SQL
reporting table. Around that load sit data-quality checks, KPI reports,
contact analytics, small learned models and streaming variants of the load.
"""

__version__ = "0.1.0"
