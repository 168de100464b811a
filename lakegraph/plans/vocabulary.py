"""The vocabulary the graph uses: classes, properties, hierarchy, domains, ranges, labels.

The axioms are stated below as plain data. The 112 concrete privilege classes
are generated by one rule from the table of securable scopes and privilege
labels: class name = scope + label in CamelCase, parents = the scope's
privilege class and the action class named by the label's first word (with
three exceptions). The vocabulary is small and of fixed size, so it is shipped
as a broadcast DataFrame; hierarchy closures are computed once from these
constants.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from lakegraph.functions.terms import (
    OWL_CLASS,
    OWL_DATATYPE_PROPERTY,
    OWL_NAMED_INDIVIDUAL,
    OWL_OBJECT_PROPERTY,
    OWL_TOP_OBJECT_PROPERTY,
    RDF_TYPE,
    RDFS_DOMAIN,
    RDFS_LABEL,
    RDFS_RANGE,
    RDFS_SUBCLASS,
    RDFS_SUBPROPERTY,
)
from lakegraph.operators.mapping import TRIPLE_SCHEMA

TOP = "owl:topObjectProperty"

# Object properties: name -> (parent property, domain, range); None where not declared.
OBJECT_PROPERTIES = {
    "clusterInWorkspace": ("inWorkspace", "Cluster", None),
    "executedBy": (None, "Query", "User"),
    "executedInWorkspace": ("inWorkspace", "Query", None),
    "functionInSchema": ("inSchema", "Function", None),
    "inCatalog": (None, "Schema", "Catalog"),
    "inMetastore": (None, "Catalog", "Metastore"),
    "inSchema": (None, None, "Schema"),
    "inTable": (None, "Column", "Table"),
    "inWorkspace": (None, None, "Workspace"),
    "lineageAction": (None, None, None),
    "metastoreRegion": (None, "Metastore", "Region"),
    "notebookReadTable": ("readTable", "Notebook", None),
    "notebookWriteTable": ("writeTable", "Notebook", None),
    "pipelineInWorkspace": ("inWorkspace", "Pipeline", None),
    "pipelineReadTable": ("readTable", "Pipeline", None),
    "pipelineWriteTable": ("writeTable", "Pipeline", None),
    "queryCompute": (None, "Query", "Compute"),
    "queryReadTable": ("readTable", "Query", None),
    "queryWriteTable": ("writeTable", "Query", None),
    "readTable": ("tableLineageAction", None, "Tabular"),
    "regionCloud": (TOP, "Region", "Cloud"),
    "tableInSchema": ("inSchema", "Table", None),
    "tableLineageAction": ("lineageAction", None, None),
    "volumeInSchema": ("inSchema", "Volume", None),
    "warehouseInWorkspace": ("inWorkspace", "Warehouse", None),
    "writeTable": ("tableLineageAction", None, "Table"),
}

# Data properties: name -> (parent property, domain).
DATA_PROPERTIES = {
    "catalogName": ("name", "Catalog"),
    "catalogOwnerEmail": ("email", "Catalog"),
    "clusterId": ("id", "Cluster"),
    "clusterName": ("name", "Cluster"),
    "clusterOwnerEmail": ("email", "Cluster"),
    "columnDataType": (None, "Column"),
    "columnName": ("name", "Column"),
    "dbrVersion": (None, "Cluster"),
    "email": (None, None),
    "functionName": ("name", "Function"),
    "id": (None, None),
    "metastoreId": ("id", "Metastore"),
    "metastoreName": ("name", "Metastore"),
    "name": (None, None),
    "pipelineCreatorEmail": ("email", "Pipeline"),
    "pipelineId": ("id", "Pipeline"),
    "pipelineName": ("name", "Pipeline"),
    "pipelineRunAsEmail": ("email", "Pipeline"),
    "schemaName": ("name", "Schema"),
    "schemaOwnerEmail": ("email", "Schema"),
    "statementId": ("id", "Query"),
    "tableName": ("name", "Table"),
    "tableOwnerEmail": ("email", "Table"),
    "tableType": (None, "Table"),
    "userEmail": ("email", "User"),
    "userId": ("id", "User"),
    "volumeName": ("name", "Volume"),
    "volumeOwnerEmail": ("email", "Volume"),
    "warehouseId": ("id", "Warehouse"),
    "warehouseName": ("name", "Warehouse"),
    "workspaceName": ("name", "Workspace"),
    "workspaceStatus": (None, "Workspace"),
}

# Classes other than the concrete privileges: name -> parent class (None for roots).
BASE_CLASSES = {
    "Resource": None,
    "Cloud": None,
    "Region": None,
    "Notebook": "Resource",
    "Pipeline": "Resource",
    "Query": "Resource",
    "User": "Resource",
    "Workspace": "Resource",
    "Compute": "Resource",
    "Cluster": "Compute",
    "Warehouse": "Compute",
    "Securable": "Resource",
    "Catalog": "Securable",
    "CleanRoom": "Securable",
    "Column": "Securable",
    "Connection": "Securable",
    "ExternalLocation": "Securable",
    "ExternalMetadata": "Securable",
    "File": "Securable",
    "Metastore": "Securable",
    "Provider": "Securable",
    "Recipient": "Securable",
    "Schema": "Securable",
    "ServiceCredential": "Securable",
    "Share": "Securable",
    "StorageCredential": "Securable",
    "Volume": "Securable",
    "Function": "Securable",
    "Model": "Function",
    "Tabular": "Securable",
    "MaterializedView": "Tabular",
    "MetricView": "Tabular",
    "Table": "Tabular",
    "View": "Tabular",
    "Privilege": "Resource",
    "SecurablePrivilege": "Privilege",
}

# Privilege actions (each a subclass of SecurablePrivilege).
ACTIONS = (
    "Access", "AllPrivileges", "ApplyTag", "Browse", "Create", "Execute", "Manage",
    "Modify", "Read", "Refresh", "Select", "Set", "Use", "Write",
)

# Privilege labels each securable scope grants.
_SCHEMA_LABELS = (
    "ALL PRIVILEGES", "MANAGE", "APPLY TAG", "CREATE FUNCTION", "CREATE MATERIALIZED VIEW",
    "CREATE MODEL", "CREATE TABLE", "CREATE VOLUME", "EXECUTE", "EXTERNAL USE SCHEMA", "MODIFY",
    "READ VOLUME", "REFRESH", "SELECT", "USE SCHEMA", "WRITE VOLUME",
)
SCOPE_LABELS = {
    "Catalog": _SCHEMA_LABELS + ("BROWSE", "CREATE SCHEMA", "USE CATALOG"),
    "CleanRoom": ("ALL PRIVILEGES", "MANAGE", "BROWSE", "EXECUTE CLEAN ROOM TASK", "MODIFY CLEAN ROOM"),
    "Connection": ("ALL PRIVILEGES", "MANAGE", "CREATE FOREIGN CATALOG", "USE CONNECTION"),
    "ExternalLocation": (
        "ALL PRIVILEGES", "MANAGE", "BROWSE", "CREATE EXTERNAL TABLE", "CREATE EXTERNAL VOLUME",
        "CREATE FOREIGN SECURABLE", "CREATE MANAGED STORAGE", "EXTERNAL USE LOCATION", "READ FILES",
        "WRITE FILES",
    ),
    "ExternalMetadata": ("ALL PRIVILEGES", "MANAGE", "BROWSE", "MODIFY"),
    "Function": ("ALL PRIVILEGES", "MANAGE", "APPLY TAG", "CREATE MODEL VERSION", "EXECUTE"),
    "MaterializedView": ("ALL PRIVILEGES", "MANAGE", "APPLY TAG", "REFRESH", "SELECT"),
    "Metastore": (
        "CREATE CATALOG", "CREATE CLEAN ROOM", "CREATE CONNECTION", "CREATE EXTERNAL LOCATION",
        "CREATE EXTERNAL METADATA", "CREATE PROVIDER", "CREATE RECIPIENT", "CREATE SERVICE CREDENTIAL",
        "CREATE SHARE", "CREATE STORAGE CREDENTIAL", "SET SHARE PERMISSION", "USE MARKETPLACE ASSETS",
        "USE PROVIDER", "USE RECIPIENT", "USE SHARE",
    ),
    "Procedure": ("ALL PRIVILEGES", "MANAGE", "EXECUTE"),
    "Schema": _SCHEMA_LABELS,
    "ServiceCredential": ("ALL PRIVILEGES", "MANAGE", "ACCESS", "CREATE CONNECTION"),
    "Share": ("SELECT",),
    "StorageCredential": (
        "ALL PRIVILEGES", "MANAGE", "CREATE EXTERNAL LOCATION", "CREATE EXTERNAL TABLE", "READ FILES",
        "WRITE FILES",
    ),
    "Table": ("ALL PRIVILEGES", "MANAGE", "APPLY TAG", "MODIFY", "SELECT"),
    "View": ("ALL PRIVILEGES", "MANAGE", "APPLY TAG", "SELECT"),
    "Volume": ("ALL PRIVILEGES", "MANAGE", "READ VOLUME", "WRITE VOLUME"),
}

# Catalog privileges that also exist as classes without the scope prefix.
UNPREFIXED = {("Catalog", "CREATE SCHEMA"): "CreateSchema", ("Catalog", "USE CATALOG"): "UseCatalog"}

# Individuals: name -> class.
INDIVIDUALS = {"AWS": "Cloud", "Azure": "Cloud", "GoogleCloud": "Cloud"}


def camel(label: str) -> str:
    """'READ VOLUME' -> 'ReadVolume'."""
    return "".join(w.capitalize() for w in label.split())


def action_of(label: str) -> str:
    """Action class of a privilege label: its first word, with three fixed exceptions."""
    if label == "ALL PRIVILEGES":
        return "AllPrivileges"
    if label == "APPLY TAG":
        return "ApplyTag"
    if label.startswith("EXTERNAL USE"):
        return "Use"
    return label.split()[0].capitalize()


def privilege_classes() -> list[tuple[str, str, str, str]]:
    """(class, scope, label, action) for every concrete privilege class."""
    out = []
    for scope, labels in SCOPE_LABELS.items():
        for label in labels:
            out.append((scope + camel(label), scope, label, action_of(label)))
            if (scope, label) in UNPREFIXED:
                out.append((UNPREFIXED[(scope, label)], scope, label, action_of(label)))
    return out


@lru_cache(maxsize=1)
def class_parents() -> dict[str, tuple[str, ...]]:
    """Direct superclasses of every class."""
    parents: dict[str, tuple[str, ...]] = {c: ((p,) if p else ()) for c, p in BASE_CLASSES.items()}
    for a in ACTIONS:
        parents[a] = ("SecurablePrivilege",)
    for scope in SCOPE_LABELS:
        parents[scope + "Privilege"] = ("SecurablePrivilege",)
    for cls, scope, _label, action in privilege_classes():
        parents[cls] = (scope + "Privilege", action)
    return parents


@lru_cache(maxsize=1)
def property_parents() -> dict[str, tuple[str, ...]]:
    out = {n: ((p,) if p else ()) for n, (p, _d, _r) in OBJECT_PROPERTIES.items()}
    out.update({n: ((p,) if p else ()) for n, (p, _d) in DATA_PROPERTIES.items()})
    return out


def _ancestors(parents: dict[str, tuple[str, ...]], node: str) -> set[str]:
    seen: set[str] = set()
    stack = list(parents.get(node, ()))
    while stack:
        n = stack.pop()
        if n not in seen:
            seen.add(n)
            stack.extend(parents.get(n, ()))
    return seen


def class_ancestors(cls: str) -> set[str]:
    return _ancestors(class_parents(), cls)


def property_ancestors(prop: str) -> set[str]:
    return _ancestors(property_parents(), prop)


def domains() -> dict[str, str]:
    d = {n: dom for n, (_p, dom, _r) in OBJECT_PROPERTIES.items() if dom}
    d.update({n: dom for n, (_p, dom) in DATA_PROPERTIES.items() if dom})
    return d


def ranges() -> dict[str, str]:
    return {n: r for n, (_p, _d, r) in OBJECT_PROPERTIES.items() if r}


def properties() -> list[str]:
    return list(OBJECT_PROPERTIES) + list(DATA_PROPERTIES)


def _iri(ns: str, name: str) -> str:
    return OWL_TOP_OBJECT_PROPERTY if name == TOP else ns + name


def axiom_triples(ns: str) -> list[tuple[str, str, str]]:
    """The vocabulary as triples: declarations, hierarchy, domains, ranges, labels, comments."""
    t: list[tuple[str, str, str]] = []
    for c, ps in class_parents().items():
        t.append((ns + c, RDF_TYPE, OWL_CLASS))
        t.extend((ns + c, RDFS_SUBCLASS, ns + p) for p in ps)
    for name, (parent, dom, rng) in OBJECT_PROPERTIES.items():
        t.append((ns + name, RDF_TYPE, OWL_OBJECT_PROPERTY))
        if parent:
            t.append((ns + name, RDFS_SUBPROPERTY, _iri(ns, parent)))
        if dom:
            t.append((ns + name, RDFS_DOMAIN, ns + dom))
        if rng:
            t.append((ns + name, RDFS_RANGE, ns + rng))
    for name, (parent, dom) in DATA_PROPERTIES.items():
        t.append((ns + name, RDF_TYPE, OWL_DATATYPE_PROPERTY))
        if parent:
            t.append((ns + name, RDFS_SUBPROPERTY, ns + parent))
        if dom:
            t.append((ns + name, RDFS_DOMAIN, ns + dom))
    for cls, _scope, label, _action in privilege_classes():
        t.append((ns + cls, RDFS_LABEL, label))
    for ind, cls in INDIVIDUALS.items():
        t.append((ns + ind, RDF_TYPE, OWL_NAMED_INDIVIDUAL))
        t.append((ns + ind, RDF_TYPE, ns + cls))
    return t


def vocabulary_triples(spark: SparkSession, ns: str) -> DataFrame:
    """The vocabulary as a (s, p, o) DataFrame, to publish beside the graph."""
    return spark.createDataFrame(axiom_triples(ns), TRIPLE_SCHEMA)
