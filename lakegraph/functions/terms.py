"""Vocabulary terms used by the mappings: namespace, rdf:type and link predicates."""

from __future__ import annotations

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_SUBCLASS = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
RDFS_SUBPROPERTY = "http://www.w3.org/2000/01/rdf-schema#subPropertyOf"
RDFS_DOMAIN = "http://www.w3.org/2000/01/rdf-schema#domain"
RDFS_RANGE = "http://www.w3.org/2000/01/rdf-schema#range"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
OWL_CLASS = "http://www.w3.org/2002/07/owl#Class"
OWL_OBJECT_PROPERTY = "http://www.w3.org/2002/07/owl#ObjectProperty"
OWL_DATATYPE_PROPERTY = "http://www.w3.org/2002/07/owl#DatatypeProperty"
OWL_NAMED_INDIVIDUAL = "http://www.w3.org/2002/07/owl#NamedIndividual"
OWL_TOP_OBJECT_PROPERTY = "http://www.w3.org/2002/07/owl#topObjectProperty"

DEFAULT_NS = "http://example.org/kg/"

# Predicates whose object is an entity IRI rather than a literal, as emitted by the mappings.
LINK_PREDICATES = (
    "inCatalog",
    "tableInSchema",
    "volumeInSchema",
    "inTable",
    "metastoreRegion",
    "executedBy",
    "executedInWorkspace",
    "queryCompute",
    "clusterInWorkspace",
    "pipelineInWorkspace",
    "warehouseInWorkspace",
    "notebookReadTable",
    "queryReadTable",
    "pipelineReadTable",
    "notebookWriteTable",
    "queryWriteTable",
    "pipelineWriteTable",
)

READ_PREDICATES = ("notebookReadTable", "queryReadTable", "pipelineReadTable")
WRITE_PREDICATES = ("notebookWriteTable", "queryWriteTable", "pipelineWriteTable")
# (read, write) pairs of one kind of actor; a flow joins a read and a write of the same subject.
READ_WRITE_PAIRS = tuple(zip(READ_PREDICATES, WRITE_PREDICATES))

CONTAINMENT_PREDICATES = ("inTable", "tableInSchema", "volumeInSchema", "inCatalog")


def term(ns: str, name: str) -> str:
    """Full IRI of a vocabulary term."""
    return ns + name


def terms(ns: str, names) -> list[str]:
    return [ns + n for n in names]


def link_predicates(ns: str) -> list[str]:
    """Full IRIs of the link predicates, rdf:type excluded."""
    return terms(ns, LINK_PREDICATES)


def iri_object_predicates(ns: str) -> list[str]:
    """Predicates whose object is written as an IRI: rdf:type plus the links."""
    return [RDF_TYPE, *link_predicates(ns)]
