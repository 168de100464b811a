"""lakegraph: platform metadata as an RDF knowledge graph, built and analysed with Spark.

Entry points live in :mod:`lakegraph.jobs` (one function per job taking
``(spark, root)``); the building blocks are in ``functions`` (IRIs, terms),
``sources`` (table readers, user ingest), ``operators`` (mappings, history,
patterns, graph algorithms), ``plans`` (the mappings, graph refresh, reports,
inference, lineage, learning), ``streaming`` and ``sinks``.
"""

__version__ = "0.1.0"
