"""Hospital demand and capacity analytics on Apache Spark.

The library turns three landed public-health sources -- monthly admission
claim files, the national monthly bed-count file and paged responses of the
facility registry -- into bronze, silver and gold tables, and answers the
questions built on them: which municipalities admit the most patients per
hospital bed, how admissions vary by month, how long patients stay, and which
municipalities share a pressure profile.

Every transformation is a function from DataFrames to a DataFrame, so the
same code runs on a laptop session or on a cluster.  ``carepulse.jobs`` holds
one ready-made job per question, each taking ``(spark, source_dir)``.
"""

from carepulse.config import DEFAULT_SLICE, Slice

__all__ = ["DEFAULT_SLICE", "Slice"]
__version__ = "0.1.0"
