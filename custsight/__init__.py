"""custsight: customer analytics as Spark DataFrame jobs.

The package cleans customer profile tables, derives spend and tenure features,
profiles distributions and correlations, segments customers, scores campaign
response, forecasts monthly spend and exports the results as tables.

Layout:

- ``sources``   reading tables and uploaded delimited exports; writing exports
- ``functions`` column expressions (date parsing, recodes, row sums)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     end-to-end jobs taking ``(spark, base_path)``
- ``streaming`` Structured Streaming versions of the ingest and rollup jobs
"""

__version__ = "0.1.0"
