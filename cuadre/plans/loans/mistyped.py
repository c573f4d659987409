"""Fuzzy matching of rejected reward requests to customers, so staff can correct mistyped RUNs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.identifiers import normalise_run
from cuadre.operators.joins import lookup
from cuadre.operators.slips import match_within_one_edit
from cuadre.plans.loans.loyalty import get_customers_with_type, resolve_requests
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables


def mistyped_run_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Match each request with a malformed or unknown RUN to all customers within one edit.

    RUNs are compared in upper case, including the check digit. Separators and leading zeros are
    stripped from the entered RUN. ``candidates`` is the number of matching customers per request.
    """
    tables = Tables.open(spark, source)
    tables.require("solicitud", "cliente", "catalogo")
    rejected = resolve_requests(tables["solicitud"], tables).filter(
        F.col("refusal").isNotNull()
    )
    entered_run = F.regexp_replace(normalise_run("run_ingresado"), "^0+", "").alias(
        "code"
    )
    customer_run = F.concat_ws("", "numrun", F.upper("dvrun")).alias("code")
    matches = materialize(
        match_within_one_edit(
            materialize(rejected.select("id_solicitud", entered_run)),
            get_customers_with_type(tables).select("nro_cliente", customer_run),
        )
    )
    candidate_counts = matches.groupBy("id_solicitud").agg(
        F.count("*").alias("candidates")
    )
    return lookup(matches, candidate_counts, ["id_solicitud"], ["nro_cliente"])
