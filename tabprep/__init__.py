"""tabprep: distributed preprocessing of scraped tabular listings on Apache Spark.

The library turns raw marketplace listings (or any flat table shaped like them)
into numeric tables ready for machine learning: sentinel cleaning, incomplete-row
removal, date and keyword features, casts, frequency-ranked category codes,
profiling and data-quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
optimises the whole chain and nothing is collected to the driver.
"""

from tabprep.config import EquipmentTerm, PipelineConfig, default_config

__all__ = ["EquipmentTerm", "PipelineConfig", "default_config"]
