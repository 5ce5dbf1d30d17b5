"""carelake: healthcare data jobs on Apache Spark.

The package turns FHIR bundle files into keyed staging tables, flattens staged
resources into curated tables, builds a claims star schema with cost reports,
cleans and analyses a country-by-year health panel, and mines clinical notes
for kidney-disease signals.  Every operator is a plain DataFrame -> DataFrame
function, so Catalyst plans the work and it scales with the cluster.

Layout:

* ``sources``   -- readers and writers (tables, bundle folders, CSV, output locations)
* ``functions`` -- Column helpers (JSON paths, timestamps, references, exact money, text)
* ``operators`` -- the data operators, grouped by domain
* ``plans``     -- runnable jobs of the form ``job(spark, base_dir) -> DataFrame``
* ``streaming`` -- incremental (Structured Streaming) versions of the loads
"""

__version__ = "0.1.0"
