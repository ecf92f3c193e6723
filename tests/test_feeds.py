"""Feed conformers on small invented lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.operators.conform import conform_ademe, conform_dgcl, conform_fonds_vert, dgcl_quarantine
from grantscope.operators.overrides import merge_overrides

FV_COLUMNS = (
    "vintage smallint, nom_region string, code_departement string, code_commune string, "
    "numero_dossier_ds string, montant_engage string, siren string, siret_beneficiaire string, "
    "nom_du_projet string, nom_demarche_ds string, nom_beneficiaire_principal string, "
    "demarche string, raison_sociale_beneficiaire string"
)
PACA = "Provence-Alpes-Côte d'Azur"


def overrides(spark, rows):
    return spark.createDataFrame(
        rows, "dossier string, code_commune string, commune string, source string, montant double, dept string, batch smallint"
    )


def fv(spark, rows):
    return spark.createDataFrame(rows, FV_COLUMNS)


def test_override_merge_later_batch_wins(spark):
    # invented placements of one application in both batches
    ov = overrides(spark, [(" 111 ", "04070", "A", "benef:x", 1.0, "04", 2023), ("111", "05061", "B", "titre:y", 1.0, "05", 2024)])
    rows = merge_overrides(ov).collect()
    assert [(r.dossier, r.code_commune, r.batch) for r in rows] == [("111", "05061", 2024)]


def test_green_fund_placement_and_filters(spark):
    ov = merge_overrides(overrides(spark, [("1", "13055", "M", "benef:x", 1.0, "13", 2023), ("3", "13055", "M", "x", 1.0, "13", 2023)]))
    lines = fv(
        spark,
        [
            (2023, PACA, "13", "NULL", "1", "1 000,00", "211300553", None, "P", "M", "B", None, None),
            (2023, PACA, "13", "NULL", "2", "1 000,00", "211300553", None, "P", "M", "B", None, None),
            (2023, "Occitanie", "30", "NULL", "3", "1 000,00", "211300553", None, "P", "M", "B", None, None),
            (2023, "Occitanie", "4", "04070", "4", "1 000,00", "211300553", None, "P", "M", "B", None, None),
            (2024, PACA, "13", "4070", "5", "2,5", "", "24130000000012", "P", None, None, "", "B"),
            (2024, PACA, "13", "13001", "6", "2,5", " ", "24130000000012", "", None, None, "", ""),
            (2024, PACA, "13", "13001", "7", "-5 000,00", "1", None, "P", None, None, "M", "B"),
        ],
    )
    out = {r.intitule: r for r in conform_fonds_vert(lines, ov).collect()}
    assert len(out) == 3
    kept = out["[M] P — B"]
    assert (kept.code_insee, kept.beneficiaire_type, kept.beneficiaire_dep, kept.subvention) == ("13055", "commune", "13", 1000.0)
    siret = out["P — B"]
    assert (siret.code_insee, siret.beneficiaire_siren, siret.beneficiaire_type) == ("04070", "241300000", "epci")
    blank = out[""]
    assert (blank.beneficiaire_siren, blank.beneficiaire_type, blank.beneficiaire_nom) == ("", "autre", "")


def test_dgcl_keeps_bad_grants_and_quarantines_bad_years(spark):
    cols = (
        "vintage smallint, published_at timestamp, exercice string, dispositif string, programme string, "
        "beneficiaire_type string, beneficiaire_siren string, beneficiaire_dep string, beneficiaire_nom string, "
        "beneficiaire_code_insee string, intitule string, cout_ht string, subvention string, taux string"
    )
    # invented DGCL lines
    rows = [
        (2023, None, " 2023", " detr\t", "119.0", "Commune", "213", "013", "A", "13001", "t", "10,5", None, "0,5"),
        (2023, None, "2023", "DSIL", "2O1", "EPCI", "243", "4", "B", "4070", "t", "NC", "-3", "35"),
        (2023, None, "NC", "DSIL", None, None, None, "13", "C", "13001", None, None, None, None),
        (2023, None, "2023", None, None, None, None, "13", "D", "13001", None, None, None, None),
        (2023, None, "2023", "DETR", None, None, None, None, "E", "13001", None, None, None, None),
        (2023, None, "2023", "DETR", None, None, None, "30", "F", "30001", None, None, None, None),
        (2023, None, "2023", "DETR", None, None, None, "13", "G", " ", None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, cols)
    got = sorted(conform_dgcl(raw).collect(), key=lambda r: r.beneficiaire_nom)
    assert [r.beneficiaire_nom for r in got] == ["A", "B"]
    a, b = got
    assert (a.exercice, a.dispositif, a.programme, a.beneficiaire_type, a.beneficiaire_dep) == (2023, "DETR\t", 119, "commune", "13")
    assert (a.cout_ht, a.subvention, a.taux) == (10.5, None, 0.5)
    assert (b.code_insee, b.beneficiaire_dep, b.programme, b.cout_ht, b.subvention) == ("04070", "04", None, None, -3.0)
    reasons = {r.beneficiaire_nom: r.reason for r in dgcl_quarantine(raw).collect()}
    assert reasons == {"C": "exercice", "D": "dispositif", "E": "beneficiaire_dep"}


def test_ademe_keeps_only_commune_grants(spark):
    # invented agency lines
    rows = [
        ("2021-06-30", " 211300553 ", "Ville de Marseille", "o", "100.5"),
        ("n/a", "211300553", "x", "o", "1e3"),
        (None, "241300000", "x", "o", "100"),
        ("2021-06-30", "2113", "x", "o", "100"),
        ("2021-06-30", "213000001", "x", "o", "100"),
        ("2021-06-30", "211300553", "x", "o", "NaN"),
        ("2021-06-30", "211300553", "x", "o", "1,5"),
        ("2021-06-30", "211300553", "x", "o", "0"),
    ]
    raw = spark.createDataFrame(rows, "dateConvention string, idBeneficiaire string, nomBeneficiaire string, objet string, montant string")
    got = conform_ademe(raw).orderBy(F.col("subvention")).collect()
    assert [(r.exercice, r.code_insee, r.subvention, r.beneficiaire_siren) for r in got] == [
        (2021, "13005", 100.5, "211300553"),
        (2023, "13005", 1000.0, "211300553"),
    ]
