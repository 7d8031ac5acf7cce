"""wardstar: hospital-operations analytics on Apache Spark.

Raw hospital feeds (patients, doctors, departments, appointments, lab results,
billing) are profiled, cleaned, typed and modelled into a star schema of four
dimensions and three facts, then tested, governed and kept current from a
change stream. Every job is a DataFrame or Structured Streaming plan; nothing
collects table rows to the driver.
"""

__version__ = "0.1.0"
