"""Reference SQL (DuckDB dialect) for inference, audits, privileges, lineage and export.

The vocabulary enters as VALUES lists of its direct axioms (subclass,
subproperty, domain, range edges); closures are computed in SQL with
recursive CTEs, independently of the Spark rule tables. Lineage reachability
uses keyed recursive CTEs that keep the first (shortest) hop count per pair.
"""

from __future__ import annotations

from lakegraph.functions.terms import LINK_PREDICATES, RDF_TYPE
from lakegraph.plans import vocabulary as V
from lakegraph.plans.graph_sql import NS, over_graph


def _values(rows, cols: str) -> str:
    def lit(x):
        return "NULL" if x is None else "'" + str(x).replace("'", "''") + "'"

    body = ", ".join("(" + ", ".join(lit(x) for x in r) + ")" for r in rows)
    return f"(VALUES {body}) t({cols})"


_SUBPROP = _values(
    [(NS + c, V._iri(NS, p)) for c, ps in V.property_parents().items() for p in ps], "child, parent"
)
_SUBCLASS = _values([(NS + c, NS + p) for c, ps in V.class_parents().items() for p in ps], "child, parent")
_DOMAIN = _values([(NS + p, NS + d) for p, d in V.domains().items()], "prop, cls")
_RANGE = _values([(NS + p, NS + r) for p, r in V.ranges().items()], "prop, cls")
_LINKS = ", ".join(f"'{NS}{p}'" for p in LINK_PREDICATES)
_DECLARED = _values([(V._iri(NS, p),) for p in V.properties()], "p")

_VOCAB_CTES = f"""
spe AS (SELECT * FROM {_SUBPROP}),
sce AS (SELECT * FROM {_SUBCLASS}),
dom AS (SELECT * FROM {_DOMAIN}),
rng AS (SELECT * FROM {_RANGE}),
sp(p, a) AS (SELECT child, parent FROM spe UNION SELECT sp.p, spe.parent FROM sp JOIN spe ON sp.a = spe.child),
sc(c, a) AS (SELECT child, parent FROM sce UNION SELECT sc.c, sce.parent FROM sc JOIN sce ON sc.a = sce.child),
iri_props AS (SELECT p FROM (VALUES {", ".join(f"('{NS}{p}')" for p in LINK_PREDICATES)}) l(p)
              UNION SELECT sp.a FROM sp WHERE sp.p IN ({_LINKS})),
dg AS (SELECT DISTINCT s, p, o FROM g),
super AS (SELECT DISTINCT dg.s, sp.a AS p, dg.o FROM dg JOIN sp ON dg.p = sp.p),
base AS (SELECT * FROM dg UNION SELECT * FROM super),
dr AS (SELECT base.s, '{RDF_TYPE}' AS p, dom.cls AS o FROM base JOIN dom ON base.p = dom.prop
       UNION
       SELECT base.o, '{RDF_TYPE}', rng.cls FROM base JOIN rng ON base.p = rng.prop
       WHERE base.p IN (SELECT p FROM iri_props)),
types AS (SELECT s, o FROM dg WHERE p = '{RDF_TYPE}' UNION SELECT s, o FROM dr),
st AS (SELECT DISTINCT types.s, '{RDF_TYPE}' AS p, sc.a AS o FROM types JOIN sc ON types.o = sc.c)
"""


def _with_vocab(body: str) -> str:
    return over_graph(f"WITH RECURSIVE {_VOCAB_CTES}\n{body}")


INFER_SUPERPROPERTIES_SQL = _with_vocab("SELECT s, p, o FROM super")
INFER_DOMAIN_RANGE_SQL = _with_vocab("SELECT DISTINCT s, p, o FROM dr")
INFER_SUPERTYPES_SQL = _with_vocab("SELECT s, p, o FROM st")
INFER_ALL_SQL = _with_vocab(
    "SELECT s, p, o FROM dg UNION SELECT s, p, o FROM super UNION SELECT s, p, o FROM dr UNION SELECT s, p, o FROM st"
)

GRAPH_AUDIT_SQL = over_graph(f"""
WITH declared AS (SELECT * FROM {_DECLARED}),
counts AS (SELECT p, count(*) AS n FROM g GROUP BY p),
subj AS (SELECT DISTINCT s FROM g)
SELECT 'undeclared' AS "check", p AS term, n FROM counts
WHERE p <> '{RDF_TYPE}' AND p NOT IN (SELECT p FROM declared)
UNION ALL
SELECT 'unused', p, 0 FROM declared WHERE p NOT IN (SELECT p FROM counts)
UNION ALL
SELECT 'dangling', p, count(*) FROM (SELECT DISTINCT p, o FROM g WHERE p IN ({_LINKS})) x
WHERE o NOT IN (SELECT s FROM subj) GROUP BY p
""", with_columns=True)

_PRIV = _values([(scope, label, NS + cls, NS + action) for cls, scope, label, action in V.privilege_classes()],
                "scope, norm, privilege_class, action")

CLASSIFY_PRIVILEGES_SQL = f"""
WITH lk AS (SELECT * FROM {_PRIV}),
g0 AS (
  SELECT 'Catalog' AS scope, catalog_name AS securable, unnest(grants) AS g FROM catalog_info
  UNION ALL SELECT 'Schema', catalog_name || '.' || schema_name, unnest(grants) FROM schema_info
  UNION ALL SELECT CASE table_type WHEN 'VIEW' THEN 'View' WHEN 'MATERIALIZED_VIEW' THEN 'MaterializedView'
                                   ELSE 'Table' END,
                   table_catalog || '.' || table_schema || '.' || table_name, unnest(grants) FROM table_info
  UNION ALL SELECT 'Volume', volume_catalog || '.' || volume_schema || '.' || volume_name, unnest(grants)
            FROM volume_info),
g1 AS (SELECT scope, securable, g.principal AS principal, unnest(coalesce(g."privileges", [])) AS label
       FROM g0 WHERE g IS NOT NULL)
SELECT g1.scope, g1.securable, g1.principal, g1.label, lk.privilege_class, lk.action
FROM g1 LEFT JOIN lk ON lk.scope = g1.scope AND lk.norm = replace(upper(trim(g1.label)), '_', ' ')
"""

PRINCIPAL_PRIVILEGES_SQL = f"""
WITH c AS ({CLASSIFY_PRIVILEGES_SQL})
SELECT lower(trim(principal)) AS principal, action, count(DISTINCT (scope, securable)) AS securables,
       count(*) AS grants
FROM c WHERE action IS NOT NULL GROUP BY 1, 2
"""

CONTAINMENT_PATHS_SQL = over_graph(f"""
WITH RECURSIVE e AS (SELECT DISTINCT s AS src, o AS dst FROM g
                     WHERE p IN ('{NS}inTable', '{NS}tableInSchema', '{NS}volumeInSchema', '{NS}inCatalog')),
r(src, dst, hops) USING KEY (src, dst) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, min(r.hops + 1) FROM r JOIN e ON r.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.src = r.src AND x.dst = e.dst)
  GROUP BY r.src, e.dst)
SELECT src AS node, dst AS container, CAST(hops AS INTEGER) AS hops FROM r
""", with_columns=True)

_EDGES = f"""
e AS (SELECT DISTINCT r.o AS src, w.o AS dst
      FROM g r JOIN g w ON r.s = w.s
      WHERE (r.p = '{NS}notebookReadTable' AND w.p = '{NS}notebookWriteTable')
         OR (r.p = '{NS}queryReadTable' AND w.p = '{NS}queryWriteTable')
         OR (r.p = '{NS}pipelineReadTable' AND w.p = '{NS}pipelineWriteTable'))"""

_CLOSURE = """
r(src, dst, hops) USING KEY (src, dst) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, min(r.hops + 1) FROM r JOIN e ON r.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.src = r.src AND x.dst = e.dst)
  GROUP BY r.src, e.dst)"""


def _reach_sql(seed: str, forward: bool) -> str:
    a, b = ("src", "dst") if forward else ("dst", "src")
    return over_graph(f"""
WITH RECURSIVE {_EDGES},
seeds AS ({seed}),
b(node, hops) USING KEY (node) AS (
  SELECT node, 0 FROM seeds
  UNION
  SELECT e.{b}, min(b.hops + 1) FROM b JOIN e ON e.{a} = b.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.b x WHERE x.node = e.{b})
  GROUP BY e.{b})
SELECT node AS table_iri, CAST(hops AS INTEGER) AS hops FROM b
""")


LINEAGE_DOWNSTREAM_SQL = _reach_sql(
    f"SELECT '{NS}table/core/reference/calendar_days' AS node", forward=True
)
LINEAGE_UPSTREAM_SQL = _reach_sql(
    "SELECT dst AS node FROM e GROUP BY dst ORDER BY count(DISTINCT src) DESC, dst LIMIT 1", forward=False
)

LINEAGE_CLOSURE_SQL = over_graph(f"""
WITH RECURSIVE {_EDGES},{_CLOSURE}
SELECT src AS upstream, dst AS downstream, CAST(hops AS INTEGER) AS hops FROM r
""")

LINEAGE_CYCLES_SQL = over_graph(f"""
WITH RECURSIVE {_EDGES},{_CLOSURE},
m AS (SELECT a.src AS node, a.dst AS other FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src)
SELECT node AS table_iri, min(other) AS scc, count(*) AS size FROM m GROUP BY node
""")

LINEAGE_COMPONENTS_SQL = over_graph(f"""
WITH RECURSIVE {_EDGES},
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
nodes AS (SELECT src AS node FROM u UNION SELECT dst FROM u),
r(src, dst) USING KEY (src, dst) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.src, u.dst FROM r JOIN u ON r.dst = u.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.src = r.src AND x.dst = u.dst)),
c AS (SELECT src AS node, min(dst) AS component FROM r GROUP BY src)
SELECT node AS table_iri, component, count(*) OVER (PARTITION BY component) AS size FROM c
""")

LINEAGE_LAYERS_SQL = over_graph(f"""
WITH RECURSIVE {_EDGES},
e2 AS (SELECT * FROM e WHERE src <> dst),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
roots AS (SELECT node FROM nodes WHERE node NOT IN (SELECT dst FROM e2)),
b(node, hops) USING KEY (node) AS (
  SELECT node, 0 FROM roots
  UNION
  SELECT e2.dst, min(b.hops + 1) FROM b JOIN e2 ON e2.src = b.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.b x WHERE x.node = e2.dst)
  GROUP BY e2.dst)
SELECT nodes.node AS table_iri, CAST(b.hops AS INTEGER) AS depth FROM nodes LEFT JOIN b USING (node)
""")


def _iri(x: str) -> str:
    v = f"CASE WHEN starts_with({x}, 'region/') THEN '{NS}' || {x} ELSE {x} END"
    for ch, rep in ((" ", "%20"), ("<", "%3C"), (">", "%3E"), ('"', "%22"), ("{", "%7B"), ("}", "%7D"),
                    ("|", "%7C"), ("^", "%5E"), ("`", "%60"), ("\\", "%5C")):
        v = f"replace({v}, '{ch}', '{rep}')"
    return f"'<' || {v} || '>'"


def _lit(x: str) -> str:
    v = f"replace(replace(replace(replace({x}, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), chr(13), '\\r')"
    return "'\"' || " + v + " || '\"'"


EXPORT_NTRIPLES_SQL = over_graph(f"""
SELECT {_iri('s')} || ' ' || {_iri('p')} || ' ' ||
       CASE WHEN p IN ('{RDF_TYPE}', {_LINKS}) THEN {_iri('o')} ELSE {_lit('o')} END || ' .' AS line
FROM (SELECT DISTINCT s, p, o FROM g)
""")
