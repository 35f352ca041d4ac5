"""kestrel: tabular analytics and model evaluation on PySpark.

The library takes raw tables to monitored models: profiling and cleaning,
campaign and retail analytics, fitted feature transforms, regression,
classification and clustering, evaluation and threshold selection, drift
reports, and validated batch or streaming scoring.

Every operator takes and returns DataFrames built from Spark SQL expressions,
MLlib and Structured Streaming, so row-level work stays on the cluster and
only model-sized parameters reach the Spark driver.
"""

__version__ = "0.1.0"
