"""crowdlens: crowd-safety risk analytics for football tournaments on Apache Spark.

Sensor readings and lookup tables are landed in a bronze layer, enriched with
their match, stadium and rivalry context in silver, scored with a weighted risk
formula in gold, and used to train and serve a random-forest risk classifier.
Every job is a Spark DataFrame plan (batch or Structured Streaming).
"""

__version__ = "0.1.0"
