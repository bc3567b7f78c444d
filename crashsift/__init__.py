"""crashsift: crash-investigation vehicle search and delta-V reconciliation on Spark.

The package turns yearly crash-investigation releases into typed, year-partitioned
tables and answers one parameterised question over them: which vehicles of a make,
model and model-year range were damaged on a given side, optionally by another
vehicle, and what was their change in velocity (delta-V) according to the damage
classification (CDC) and to the vehicle's event data recorder (EDR)?

Layout
------
``functions``  column expressions (text cleaning, code coercion, delta-V arithmetic)
``sources``    readers and writers (release tables, format catalogues, CSV export)
``operators``  DataFrame -> DataFrame building blocks (filters, contacts, delta-V,
               labels, quality checks, ordering, analytics)
``plans``      composed plans: the vehicle search and its batch variants
``streaming``  Structured Streaming jobs that keep tables and saved searches current
``jobs``       ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
