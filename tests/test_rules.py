"""Cleaning rules, one small case at a time.

All inputs here are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.functions.codes import (
    classify_siren,
    commune_from_siren,
    normalize_department,
    pad_code,
    pad_code_uncut,
)
from grantscope.config import SIREN_KIND_PREFIXES
from grantscope.functions.dates import year_of_iso_date
from grantscope.functions.numbers import (
    integral_smallint,
    parse_comma_decimal,
    parse_dot_decimal,
    parse_french_amount,
)
from grantscope.functions.text import fold_text, name_variant_key, strip_whitespace, trim_spaces
from grantscope.operators.ledger import repair_codes
from tests.frames import ledger_frame, strings


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_code_padding(spark):
    assert one_col(spark, ["4070", "130551", "13055"], pad_code) == ["04070", "13055", "13055"]
    assert one_col(spark, ["4070", "130551"], pad_code_uncut) == ["04070", "130551"]


def test_department_normalisation(spark):
    assert one_col(spark, ["013", "4", "2A", "971", "000"], normalize_department) == ["13", "04", "2A", "97", "00"]


def test_trims(spark):
    assert one_col(spark, ["A ", "A\t", " A ", None], trim_spaces) == ["A", "A\t", "A", None]
    assert one_col(spark, ["A\t", "\n A ", " x　"], strip_whitespace) == ["A", "A", "x"]


def test_french_amounts(spark):
    got = one_col(
        spark,
        ["1 234,50", "1 234,50", "", "abc", "-5", "1.234,56", "1 234,56", "nan", "inf", "36 848,02", "5"],
        parse_french_amount,
    )
    assert got == [1234.5, 1234.5, None, None, -5.0, None, None, None, None, 36848.02, 5.0]


def test_comma_and_dot_numbers(spark):
    assert one_col(spark, ["391076,22", "-12", "1 250 000,00", "NC", "1,2,3", "2023\n"], parse_comma_decimal) == [
        391076.22,
        -12.0,
        None,
        None,
        None,
        None,
    ]
    assert one_col(spark, ["1234.0", "1e3", "NaN", "Infinity", "1d", "0,287", "21 450", "s"], parse_dot_decimal) == [
        1234.0,
        1000.0,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_programme_must_be_integral(spark):
    assert one_col(spark, ["119", "119.0", "2O1", "", "119.5", "40000"], integral_smallint) == [119, 119, None, None, None, None]


def test_agreement_year(spark):
    got = one_col(spark, ["2021-06-30", "n/a", None, "2024-02-30", "30/06/2021", "2021-6-3"], lambda c: year_of_iso_date(c, 2023))
    assert got == [2021, 2023, 2023, 2023, 2023, 2023]


def test_siren_decoding(spark):
    assert one_col(spark, ["211300553"], lambda c: commune_from_siren(c, "published")) == ["13005"]
    assert one_col(spark, ["211300553"], lambda c: commune_from_siren(c, "corrected")) == ["13055"]


def test_siren_kinds(spark):
    got = one_col(spark, ["213", "200", "241", "22", "231", "99", "", "2"], lambda c: classify_siren(c, SIREN_KIND_PREFIXES))
    assert got == ["commune", "epci", "epci", "departement", "region", "autre", "autre", "autre"]


def test_code_repairs(spark):
    rows = [
        {"code_insee": "84000"},
        {"code_insee": "13201"},
        {"code_insee": "13216"},
        {"code_insee": "13217"},
        {"code_insee": "13005", "source": "ADEME", "beneficiaire_nom": "Ville de MARSEILLE"},
        {"code_insee": "13005", "source": "DGCL", "beneficiaire_nom": "Ville de MARSEILLE"},
        {"code_insee": "13005", "source": "ADEME", "beneficiaire_nom": None},
    ]
    once = repair_codes(ledger_frame(spark, rows))
    got = [r.code_insee for r in once.collect()]
    assert got == ["84007", "13055", "13055", "13217", "13055", "13005", "13005"]
    twice = [r.code_insee for r in repair_codes(once).collect()]
    assert twice == got


def test_text_folding(spark):
    assert fold_text("Cité édu.") == "CITE EDU."
    got = one_col(spark, ["Commune  de\tSaint-Étienne", "COMMUNE DE SAINT-ETIENNE"], name_variant_key)
    assert got[0] == got[1] == "COMMUNE DE SAINT-ETIENNE"
    assert strings(spark, ["a"], [("x",)]).count() == 1
