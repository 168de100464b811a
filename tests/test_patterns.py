from lakegraph.operators.patterns import absent, match, optional


def graph(spark):
    return spark.createDataFrame(
        [("q1", "reads", "t1"), ("q1", "reads", "t1"), ("q2", "reads", "t2"), ("q1", "by", "u1"),
         ("t1", "in", "s1"), ("t2", "in", "s1"), ("t3", "in", "s2")],
        "s string, p string, o string",
    )


def test_match_joins_on_shared_variables_distinct(spark):
    b = match(graph(spark), ("?q", "reads", "?t"), ("?t", "in", "?s"))
    assert sorted(tuple(r) for r in b.select("q", "t", "s").collect()) == [("q1", "t1", "s1"), ("q2", "t2", "s1")]


def test_constant_subject_and_repeated_variable(spark):
    g = spark.createDataFrame([("a", "p", "a"), ("a", "p", "b")], "s string, p string, o string")
    assert match(g, ("?x", "p", "?x")).count() == 1
    assert match(g, ("a", "p", "?o")).count() == 2


def test_optional_and_absent(spark):
    g = graph(spark)
    b = match(g, ("?q", "reads", "?t"))
    o = optional(b, g, ("?q", "by", "?u"))
    assert sorted((r.q, r.u) for r in o.collect()) == [("q1", "u1"), ("q2", None)]
    tables = match(g, ("?t", "in", "?s"))
    unread = absent(tables, g, ("?q", "reads", "?t"))
    assert [r.t for r in unread.collect()] == ["t3"]
