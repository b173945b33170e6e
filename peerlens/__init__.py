"""peerlens: career and peer-dominance analytics on Apache Spark.

The library turns landed player documents and hand-kept lookups into typed
season tables, rolls seasons up into careers, ranks every line and career
against its peers, and measures how far one chosen (focal) player stands above
the field. Every model is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans and optimises the whole lineage.

Package layout:

* ``sources``   - typed scans of the input tables, documents and lookups, and sinks.
* ``functions`` - column expressions (exact rates, label decoding, name building).
* ``operators`` - reusable plan shapes: histogram ranks, size-checked broadcast,
  data-quality checks, graph components, nearest neighbours.
* ``plans``     - the models and analytic jobs, one function per output table.
* ``streaming`` - incremental versions of ingest and career roll-ups.
"""

__version__ = "0.1.0"
