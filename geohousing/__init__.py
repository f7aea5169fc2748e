"""geohousing: property sales analysed by their proximity to schools, on Spark.

The package cleans a sales register and a school directory, pairs homes with
schools through a scalable great-circle radius join, and derives price reports.
Every operation is a DataFrame transformation built from native Spark expressions.
"""

__version__ = "0.1.0"
