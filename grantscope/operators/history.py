"""The ledger as it was known on an earlier day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.dates import is_iso_date
from grantscope.functions.text import trim_spaces
from grantscope.operators.conform import conform_dgcl
from grantscope.operators.ledger import build_ledger, repair_codes
from grantscope.sources.tables import RawTables


def ledger_as_of(raw: RawTables, typed: DataFrame, day: datetime) -> DataFrame:
    """Ledger rows known before ``day`` (a moment with its time zone), and ``provisoire``.

    Lines that granting offices typed (``typed``) stand in, provisionally, for
    each vintage of which the national file was not out yet.
    """
    published = lambda lines: lines.where(F.col("published_at") < F.lit(day))
    signed = trim_spaces(F.col("dateConvention"))
    later = F.coalesce(is_iso_date(signed) & (signed >= f"{day:%Y-%m-%d}"), F.lit(False))
    national = published(raw.dotations)
    known = RawTables(
        dotations=national,
        fonds_vert=published(raw.fonds_vert),
        ademe_aides=raw.ademe_aides.where(~later),
        dossier_overrides=raw.dossier_overrides,
    )
    waiting = published(typed).join(national.select("vintage").distinct(), "vintage", "left_anti")
    return (
        build_ledger(known).withColumn("provisoire", F.lit(False))
        .unionByName(repair_codes(conform_dgcl(waiting)).withColumn("provisoire", F.lit(True)))
    )
