"""stormcart: weather-enriched retail sales and a star schema, as Spark jobs.

Layers:

* ``stormcart.functions`` - column expressions (distances, dates, bands, keys).
* ``stormcart.sources``   - declared schemas, readers, Parquet layers, publication.
* ``stormcart.operators`` - DataFrame operators (cleaning, weather, matching, ids, star).
* ``stormcart.plans``     - the jobs and reports, each a function of a session and paths.
* ``stormcart.streaming`` - incremental ingestion and continuously maintained tables.
"""

__version__ = "0.1.0"
