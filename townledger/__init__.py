"""A city's open-data warehouse, built with Spark.

Landed public feeds are typed, deduplicated and tagged with neighborhoods, aggregated into marts,
validated and published. Every job is a function ``job(spark, landing, settings)`` that reads the
feeds in the ``landing`` folder and returns its result as a DataFrame.
"""

from townledger.settings import City, Settings

__all__ = ["City", "Settings"]
