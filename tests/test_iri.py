from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegraph.functions import iri

NS = "http://example.org/kg/"


def test_form_encoding_of_catalog_keys(spark):
    df = spark.createDataFrame([("a b+c/d~e*f#é",)], "c string")
    got = df.select(iri.fill_template(NS, "catalog/{c}").alias("i")).first()["i"]
    assert got == NS + "catalog/a+b%2Bc%2Fd%7Ee*f%23%C3%A9"


def test_null_key_part_prints_null(spark):
    df = spark.createDataFrame([(None, "s1")], "w string, s string")
    row = df.select(iri.fill_template(NS, "query/{+w}/{+s}").alias("q"), iri.fill_template(NS, "user/{+id}", id=F.lit(None)).alias("u")).first()
    assert row["q"] == NS + "query/null/s1"
    assert row["u"] == NS + "user/null"


def test_unencoded_templates_collide_and_encoded_ones_do_not(spark):
    df = spark.createDataFrame([("a/b", "c"), ("a", "b/c")], "x string, y string")
    q = {r[0] for r in df.select(iri.fill_template(NS, "query/{+x}/{+y}")).collect()}
    s = {r[0] for r in df.select(iri.fill_template(NS, "schema/{x}/{y}")).collect()}
    assert len(q) == 1 and len(s) == 2


def test_region_iri_has_no_namespace(spark):
    df = spark.createDataFrame([("azure", "middle east")], "c string, r string")
    assert df.select(iri.fill_template("", "region/{+c}/{+r}")).first()[0] == "region/azure/middle east"


def test_iri_kind(spark):
    df = spark.createDataFrame([(NS + "table/a/b/c",), ("region/aws/x",), ("other",)], "i string")
    assert [r[0] for r in df.select(iri.iri_kind(NS, "i")).collect()] == ["table", "region", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=6), st.text(max_size=6)), min_size=1, max_size=8, unique=True))
def test_encoded_iris_are_injective(spark, keys):
    df = spark.createDataFrame(keys, "c string, s string")
    iris = [r[0] for r in df.select(iri.fill_template(NS, "schema/{c}/{s}")).collect()]
    assert len(set(iris)) == len(keys)
