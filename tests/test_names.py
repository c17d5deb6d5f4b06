"""Name rules: company test, enye repair, title case."""

from __future__ import annotations

import pytest

from tradelens.functions.names import is_company, repair_enye, title_case

# Made-up importer names for the tests.
COMPANIES = ["ALFA S.A.", "BETA S R L", "COOPERATIVA SUR", "GAMA SRL  ", "DELTA S.A.U.", "ACME INC.",
             "FOO GMBH", "BAR LIMITED", "INDUSTRIAS SACIF", "BAZ CORPORATION", "LA MUTUAL", "QUX LLC",
             "  epsilon sa", "COMPAÑIA SAS"]
PEOPLE = ["ROSA PEREZ", "ANA SOSA", "SAMUEL SAAVEDRA", "JOSE SAÑA", "INCA PEREZ", "SASA", "LLCA"]


@pytest.mark.parametrize("name, expected", [(n, True) for n in COMPANIES] + [(n, False) for n in PEOPLE])
def test_company_rule(spark, name, expected):
    df = spark.createDataFrame([(name,)], "importer string")
    assert df.select(is_company("importer")).first()[0] is expected


def test_null_name_is_neither(spark):
    df = spark.createDataFrame([(None,)], "importer string")
    assert df.select(is_company("importer")).first()[0] is None


@pytest.mark.parametrize("raw, repaired", [
    ("COMPA?IA SAS", "COMPAÑIA SAS"), ("?ANDU", "?ANDU"), ("ESPA?A ?", "ESPAÑA ?"), ("A??B", "A??B"),
    ("MU?OZ Y PE?A", "MUÑOZ Y PEÑA"), ("É?A", "ÉÑA"),
])
def test_repair_enye(spark, raw, repaired):
    df = spark.createDataFrame([(raw,)], "importer string")
    assert df.select(repair_enye("importer")).first()[0] == repaired


@pytest.mark.parametrize("raw", ["INDET.(AFRICA)", "SIN DATO", "CONGO, REP. DEM.", "ZIMBABWE", "d'ivoire", "3d x"])
def test_title_case_matches_python(spark, raw):
    df = spark.createDataFrame([(raw,)], "label string")
    assert df.select(title_case("label")).first()[0] == raw.title()
