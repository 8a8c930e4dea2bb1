"""Jobs and reports: each public function takes a Spark session and paths.

* ``model``       - ``SalesWeather``, every derived table of one delivery, lazily.
* ``reports``     - reports over one delivery (``fn(spark, input_folder)``).
* ``jobs``        - raw to silver, silver to gold, the daily refresh, publication.
* ``incremental`` - product-dimension growth and silver replacement by capture day.
* ``refresh``     - one delivery of sales applied to stored silver and star tables.
* ``feed``        - what each delivery changes in silver, as a stored feed.
* ``release``     - star tables released together as numbered versions.
* ``reference_sql`` - DuckDB SQL stating what many reports return.
"""
