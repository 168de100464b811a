"""Incidents, access reviews, tables in statements and lineage completeness against plain versions."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from lakegraph import jobs
from lakegraph.plans import access, incidents, statement_tables
from lakegraph.sources.tables import Tables

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 9, 1, tzinfo=UTC)


def plain_impact(rows, seed, start):
    """Bad tables by going through all copies until nothing changes."""
    bad = {seed: start}
    changed = True
    while changed:
        changed = False
        for _, src, dst, at in rows:
            if src in bad and dst is not None and bad[src] <= at < bad.get(dst, dt.datetime.max.replace(tzinfo=UTC)):
                bad[dst], changed = at, True
    copies = defaultdict(set)
    for record, src, dst, at in rows:
        if src in bad and dst is not None and bad[src] <= at:
            copies[dst].add(record)
    return {t: (since, len(copies[t])) for t, since in bad.items()}


def impact(spark, rows, seed, start):
    names = "record_id string, source_table_full_name string, target_table_full_name string, event_time timestamp"
    t = Tables(spark, overrides={"table_lineage": spark.createDataFrame(rows, names)})
    found = incidents.incident_impact(t, seed, start).collect()
    return {r[0]: (r[1].astimezone(UTC), r[2]) for r in found}


def test_bad_data_only_travels_forward_in_time(spark):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    rows = [
        ("1", "seed", "a", at(1)),
        ("1", "seed", "a", at(1)),  # delivered twice
        ("2", "a", "b", at(1)),  # the same instant
        ("3", "b", "c", at(0)),  # before b went bad
        ("4", "b", "seed", at(2)),  # a cycle
        ("5", "a", "a", at(3)),
        ("6", "seed", None, at(4)),
        ("7", None, "d", at(4)),
        ("8", "seed", "e", at(-1)),
        ("9", "a", "f", at(5)),
        ("10", "b", "f", at(3)),
    ]
    got = impact(spark, rows, "seed", at(0))
    assert got == plain_impact(rows, "seed", at(0))
    assert got == {"seed": (at(0), 1), "a": (at(1), 2), "b": (at(1), 1), "f": (at(3), 2)}
    assert impact(spark, rows, "unknown", at(0)) == {"unknown": (at(0), 0)}


def test_bad_data_in_random_lineage(spark):
    pick = random.Random(5)
    table = lambda: pick.choice([None, *map(str, range(25))])
    rows = [(str(i), table(), table(), DAY + dt.timedelta(hours=pick.randrange(60))) for i in range(300)]
    assert impact(spark, rows, "3", DAY + dt.timedelta(hours=5)) == plain_impact(rows, "3", DAY + dt.timedelta(hours=5))


def plain_access(t):
    """Access of every user, a user and a table at a time."""
    key = lambda s: None if s is None else s.strip(" ").lower()
    may = lambda g: any((p or "").strip(" ").upper().replace("_", " ") in ("SELECT", "ALL PRIVILEGES") for p in g["privileges"] or [])
    grants = defaultdict(set)
    for name, columns in (("catalog_info", ["catalog_name"]), ("schema_info", ["catalog_name", "schema_name"]), ("table_info", access.TABLE)):
        for row in t(name).collect():
            grants[tuple(row[c] for c in columns)] |= {key(g["principal"]) for g in row["grants"] or [] if g and may(g)}
    tables = {tuple(r) for r in t("table_info").select(*access.TABLE).collect()}
    users, groups = defaultdict(set), defaultdict(set)
    for row in t("user_directory").collect():
        users[row["id"]] |= {key(e) for e in [row["user_name"], *[e and e["value"] for e in row["emails"] or []]]} - {None}
        groups[row["id"]] |= {key(g and g["display"]) for g in row["groups"] or []} - {None}
    reads = defaultdict(set)
    for row in t("table_lineage").select("created_by", *[f"source_{c}" for c in access.TABLE]).distinct().collect():
        reads[key(row[0])].add(tuple(row[1:]))
    out = {}
    for user, own in users.items():
        principals = own | groups[user]
        granted = {x for x in tables if any(principals & grants[x[:n]] for n in (1, 2, 3))}
        read = {x for a in own for x in reads[a]} & tables
        out[user] = (len(granted), len(read), len(granted - read))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_access_matches_a_plain_version(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    got = {r[0]: tuple(r[1:]) for r in access.unused_access(t).collect()}
    assert got == plain_access(t)


def test_shared_grants_are_not_expanded_per_user(spark, data_dir):
    found = access.unused_access(Tables(spark, f"{data_dir}/sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap_or_agg" in plan and "Cartesian" not in plan


def test_reads_are_not_kept_as_bitmaps_per_user(spark, data_dir):
    found = access.unused_access(Tables(spark, f"{data_dir}/sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[user_id#\d+, bucket", plan)


# Made-up names and statements.
NAMES = [
    ("core", "ref", "days"),
    ("core", "ref", "days of week"),
    ("core", "ref", "days of week#2 "),
    ("Core", "Ref", "Days"),
    ("my cat", "a.b", "t"),
    ("#x", "s", "ünï"),
    ("c", "s", "t+"),
    ("数据", "库", "表"),
]
STATEMENTS = [
    "select * from CORE.ref.Days",
    "from core.ref.days of week where",
    "core.ref.days of week#2 x, core.ref.days of week#2x",
    "xcore.ref.days core.ref.days_ core.ref.days2 core.ref.daysé",
    "`core.ref.days`/*my cat.a.b.t*/--#x.s.ünï",
    "y#x.s.ünï #x.s.ünï",
    "c.s.t+ c.s.t+1 c.s.t",
    "在数据.库.表 数据.库.表。",
    "a.core.ref.days.b",
    "no table. at all",
    "." * 50,
    "",
]


def plain_names(text):
    text, found = text.lower(), set()
    word = lambda c: c == "_" or c.isalpha() or c.isdecimal()
    for at in range(len(text)):
        here = []
        for table in NAMES:
            name = ".".join(table).lower()
            end = at + len(name)
            before = at > 0 and word(text[at - 1])
            after = end < len(text) and word(text[end])
            if text.startswith(name, at) and not before and not after:
                here.append((len(name), table))
        found |= {table for size, table in here if size == max(here)[0]}
    return found


def test_names_in_statements(spark):
    tables = spark.createDataFrame(NAMES, ", ".join(f"{c} string" for c in statement_tables.TABLE))
    rows = spark.createDataFrame(list(enumerate(STATEMENTS)), "id int, statement_text string")
    got = defaultdict(set)
    for row in statement_tables.named_tables(rows, tables, "id").collect():
        got[row[0]].add(tuple(row[1:]))
    assert got == {i: plain_names(s) for i, s in enumerate(STATEMENTS) if plain_names(s)}
    assert statement_tables.named_tables(rows, tables.limit(0), "id").collect() == []


def test_only_the_newest_finished_statement_counts(spark):
    seen = [("w", "1", "core.ref.days", "FINISHED", 1), ("w", "1", "core.ref.days", "FAILED", 2), ("w", "2", "x", "RUNNING", 1)]
    seen += [("w", "2", "core.ref.days", "FINISHED", 2), ("v", "2", "core.ref.days", "FINISHED", 2)]
    rows = [(w, s, text, status, DAY + dt.timedelta(hours=h)) for w, s, text, status, h in seen]
    sides = [f"{side}_{c}" for side in ("source", "target") for c in statement_tables.TABLE]
    t = Tables(spark, overrides={
        "query_history": spark.createDataFrame(rows, "workspace_id string, statement_id string, statement_text string, execution_status string, update_time timestamp"),
        "table_info": spark.createDataFrame(NAMES[:1], ", ".join(f"{c} string" for c in statement_tables.TABLE)),
        "table_lineage": spark.createDataFrame([("v", "2", None, None, None, "core", "ref", "days")], "workspace_id string, statement_id string, " + ", ".join(f"{c} string" for c in sides)),
    })
    assert sorted(map(tuple, statement_tables.statement_table_use(t).collect())) == [
        ("v", "2", "core", "ref", "days", True),
        ("w", "2", "core", "ref", "days", False),
    ]


def test_completeness_whichever_stream_comes_first(spark, scratch_dir):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    lineage = [(r, DAY.date(), w) for r, w in (("1", "w"), ("2", "w"), ("3", "w"), ("3", "w"), ("4", "v"), ("5", "w"))]
    deliveries = [("1", at(2)), ("2", at(30)), ("2", at(24)), ("3", at(50)), ("3", at(23)), ("unknown", at(1)), ("5", at(3))]
    parts = [(lineage[:2], deliveries[3:4]), (lineage[4:5], deliveries[:2]), (lineage[2:4], deliveries[2:3]), (lineage[5:], deliveries[4:])]
    seen = []
    for records, arrived in parts:
        for name, rows, columns in (
            ("table_lineage", records, "record_id string, event_date date, workspace_id string"),
            ("lineage_deliveries", arrived, "record_id string, delivered_at timestamp"),
        ):
            spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
        # Every run is a new session that resumes where the last one stopped.
        found = jobs.lineage_completeness(spark.newSession(), scratch_dir).collect()
        seen.append({r["workspace_id"]: (r["records"], r["on_time"], r["late"], r["complete_at"] and r["complete_at"].astimezone(UTC)) for r in found})
    assert seen[0] == {"w": (2, 0, 2, None)}
    assert seen[1] == {"w": (2, 1, 1, at(30)), "v": (1, 0, 1, None)}
    assert seen[3] == {"w": (4, 3, 1, at(24)), "v": (1, 0, 1, None)}
