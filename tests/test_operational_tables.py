"""Tests that jobs give the same results on normalised database tables as on the source tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.plans.buildings.notices import build_notices
from cuadre.plans.cards.levy import build_levy_detail
from cuadre.plans.cards.transactions import TRANSACTIONS
from cuadre.plans.clinic.community_service import ServiceRules, build_postings
from cuadre.plans.clinic.fines import DAILY_RATES, build_fines
from cuadre.sources.catalog import get_catalog_rows
from cuadre.sources.operational import (
    BAND_TABLES,
    CODE_TABLES,
    normalize_operational_tables,
)
from cuadre.sources.schemas import CUSTOMER_NAMES, EMPLOYEE_NAMES, PERSON_NAMES
from cuadre.sources.tables import SchemaError, Tables
from tests.support import rows_of

DATABASE_TYPES = {"bigint": "decimal(30,0)", "date": "timestamp_ntz"}


@pytest.fixture
def tables(spark, awkward) -> Tables:
    return Tables(spark, awkward)


def convert_database_tables(tables: Tables, *lookup_names: str, **dfs) -> Tables:
    """Give lookup tables and DataFrames uppercase columns and database types, then normalise."""
    for name in lookup_names:
        lookup_df = get_catalog_rows(tables, name)
        if name in CODE_TABLES:
            dfs[name] = lookup_df.select("codigo", "nombre").toDF(*CODE_TABLES[name])
        else:
            dfs[name] = lookup_df.select("desde", "hasta", "porcentaje").toDF(
                *BAND_TABLES[name]
            )
    for name, df in dfs.items():
        dfs[name] = df.select(
            [
                F.col(c).cast(DATABASE_TYPES.get(t, t)).alias(c.upper())
                for c, t in df.dtypes
            ]
        )
    return normalize_operational_tables(tables.spark, **dfs)


def test_card_levy_matches_source_with_fractional_pesos(tables):
    total = F.col("monto_total_transaccion")
    fractional_total = total - F.signum(total).cast("int") * F.lit(Decimal("0.5"))
    db_tables = convert_database_tables(
        tables,
        *("tipo_transaccion_tarjeta", "tramo_aporte_sbif"),
        cliente=tables["cliente"].select("numrun", "dvrun", "cod_tipo_cliente"),
        tarjeta_cliente=tables["tarjeta_cliente"],
        transaccion_tarjeta_cliente=tables[TRANSACTIONS]
        .withColumn("monto_total_transaccion", fractional_total)
        .drop("fecha_carga"),
    )
    assert rows_of(build_levy_detail(db_tables, 2026)) == rows_of(
        build_levy_detail(tables, 2026)
    )


def test_clinic_fines_and_postings_match_source(tables):
    visits_df = tables["atencion"].distinct()
    payment_columns = ["fecha_venc_pago", "fecha_pago"]
    db_tables = convert_database_tables(
        tables,
        *("especialidad", "correccion_especialidad", "unidad", "correccion_unidad"),
        "porc_descto_3ra_edad",
        paciente=tables["persona"].withColumnRenamed("numrun", "pac_run"),
        medico=tables["empleado"]
        .select("numrun_emp", "dvrun_emp", *EMPLOYEE_NAMES, "telefono", "uni_id")
        .toDF("med_run", "dv_run", *PERSON_NAMES, "telefono", "uni_id"),
        atencion=visits_df.drop("costo", *payment_columns),
        pago_atencion=visits_df.select("ate_id", *payment_columns).dropna(
            subset="fecha_venc_pago"
        ),
    )
    fines = [
        rows_of(build_fines(source, 2025, DAILY_RATES))
        for source in (db_tables, tables)
    ]
    postings = [
        rows_of(build_postings(source, 2025, ServiceRules())[0])
        for source in (db_tables, tables)
    ]
    assert fines[0] == fines[1] != []
    assert postings[0] == postings[1] != []


def test_building_notices_match_source(tables):
    def make_people_df(suffix):
        columns = (
            f"{column}_{suffix}" for column in ("numrun", "dvrun", *CUSTOMER_NAMES)
        )
        return tables["persona"].drop("fecha_nacimiento").toDF(*columns)

    building_columns = {
        "nombre_edif": F.hex("id_edif"),
        "numrun_adm": F.col("id_edif") + 99,
    }
    bills_df = tables["gasto_comun"].withColumns(building_columns)
    db_tables = convert_database_tables(
        tables,
        edificio=bills_df.select("id_edif", *building_columns).distinct(),
        gasto_comun=bills_df.drop(*building_columns),
        pago_gasto_comun=tables["pago_gasto_comun"].drop("fecha_carga"),
        administrador=make_people_df("adm").filter("numrun_adm < 110"),
        responsable_pago_gasto_comun=make_people_df("rpgc"),
    )
    expected = rows_of(
        build_notices(tables.replacing(gasto_comun=bills_df), uf_value=10)
    )
    assert rows_of(build_notices(db_tables, uf_value=10)) == expected != []


def test_missing_required_column_raises_schema_error(spark, tables):
    with pytest.raises(SchemaError, match="tarjeta_cliente lacks column numrun"):
        normalize_operational_tables(
            spark, tarjeta_cliente=tables["tarjeta_cliente"].drop("numrun")
        )
