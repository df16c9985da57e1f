"""Driver-safety analytics for vehicle fleets on Apache Spark.

``functions``  column expressions: ids, numbers, timestamps, severity and risk bands
``sources``    Parquet, CSV and workbook I/O, and incrementally loaded tables
``operators``  DataFrame transformations: cleaning, features, rankings and distributions
``ml``         risk tasks, splits, classifiers and their evaluation
``streaming``  Structured Streaming queries over the live feeds
``plans``      end-to-end jobs that read an input folder and write results
"""

__version__ = "0.2.0"
