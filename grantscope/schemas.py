"""Spark schemas of the conformed tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
}


def schema_of(ddl: str) -> StructType:
    """Schema from ``name type, ...`` with the simple types used here."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

LEDGER_DDL = (
    "exercice smallint, dispositif string, programme smallint, "
    "beneficiaire_type string, beneficiaire_siren string, beneficiaire_dep string, "
    "beneficiaire_nom string, code_insee string, intitule string, "
    "cout_ht double, subvention double, taux double, source string"
)
LEDGER_SCHEMA = schema_of(LEDGER_DDL)
LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.fieldNames())

# Stored beside each ledger row, for audits: the year of the file it came from,
# the repair of its commune code, and whether its year was assumed.
TRACED_LEDGER_SCHEMA = schema_of(LEDGER_DDL + ", vintage smallint, repair string, assumed_year boolean")

# The ledger is stored partitioned by feed and fiscal year.
LEDGER_PARTITIONS = ("source", "exercice")

QUARANTINE_DDL = (
    "vintage smallint, exercice string, dispositif string, beneficiaire_dep string, "
    "beneficiaire_code_insee string, beneficiaire_nom string, reason string"
)
QUARANTINE_SCHEMA = schema_of(QUARANTINE_DDL)

ZONAGES_DDL = "code_insee string, pvd int, acv int, va int, ti int, fs int, cite_edu int"
OFGL_DDL = (
    "code_insee string, region string, population double, strate string, rural string, "
    "montagne string, touristique string, agregat string, montant double"
)
FILOSOFI_DDL = (
    "code_insee string, revenu_median double, nb_menages double, gini double, "
    "pct_retraites double, pct_prestations double, pct_activite double"
)

CONTEXT_DDL = (
    "code_insee string, nom_commune string, departement string, nb_projets_total bigint, "
    "subventions_total double, cout_total double, premiere_annee smallint, "
    "derniere_annee smallint, nb_dispositifs_utilises bigint, "
    "pvd int, acv int, va int, ti int, fs int, cite_edu int, "
    "population double, strate string, region string, rural string, montagne string, "
    "touristique string, epargne_brute double, dette double, depenses_equip double, "
    "recettes_fonct double, revenu_median double, nb_menages double, gini double, "
    "pct_retraites double, pct_prestations double, pct_activite double"
)
CONTEXT_SCHEMA = schema_of(CONTEXT_DDL)
