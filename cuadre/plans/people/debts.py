"""Overdue debt per person across loans, clinic visits and building fees."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import ARREARS_CUT_OFF
from cuadre.functions.aggregates import total
from cuadre.operators.joins import lookup
from cuadre.plans.buildings.bills import BILLS, PAYMENTS, with_unpaid_flag
from cuadre.plans.clinic.visits import VISITS, deduplicate_visits
from cuadre.plans.loans.deferral_rules import LOAN, SCHEDULE
from cuadre.sources.tables import Source, Tables


def person_debt_exposure(
    spark: SparkSession, source: Source, *, cut_off: date = ARREARS_CUT_OFF
) -> DataFrame:
    """Aggregate unpaid debts due before ``cut_off`` per RUN, with a total for each debt type."""
    tables = Tables.open(spark, source)
    as_of = F.lit(cut_off)
    debts_by_type = {
        "loan_debt": _get_loan_debts(tables, as_of),
        "clinic_debt": _get_clinic_debts(tables, as_of),
        "fee_debt": _get_fee_debts(tables, as_of),
    }
    labelled_debts = (
        df.withColumn("kind", F.lit(debt_type))
        for debt_type, df in debts_by_type.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_debts)
        .filter(F.col("numrun").isNotNull())
        .groupBy("numrun")
        .agg(
            *(
                total("amount", where=F.col("kind") == debt_type).alias(debt_type)
                for debt_type in debts_by_type
            ),
            total("amount").alias("total_debt"),
            F.sum("debts").alias("open_debts"),
            F.min("oldest_due").alias("oldest_due"),
        )
    )


def _get_loan_debts(tables: Tables, as_of: Column) -> DataFrame:
    due_instalments = tables[SCHEDULE].filter(F.col("fecha_venc_cuota") < as_of)
    unpaid = due_instalments.filter(F.col("fecha_pago_cuota").isNull())
    debts_per_loan = _aggregate_debts(
        unpaid, F.col(LOAN), "valor_cuota", "fecha_venc_cuota"
    )
    loans = debts_per_loan.join(tables["credito_cliente"], LOAN)
    customer_loans = lookup(loans, tables["cliente"], ["nro_cliente"], [LOAN])
    return customer_loans.select("numrun", "amount", "debts", "oldest_due")


def _get_clinic_debts(tables: Tables, as_of: Column) -> DataFrame:
    due_visits = tables[VISITS].filter(F.col("fecha_venc_pago") < as_of)
    unpaid = deduplicate_visits(due_visits.filter(F.col("fecha_pago").isNull()))
    return _aggregate_debts(
        unpaid, F.col("pac_run").alias("numrun"), "costo", "fecha_venc_pago"
    )


def _get_fee_debts(tables: Tables, as_of: Column) -> DataFrame:
    due_bills = tables[BILLS].filter(F.col("fecha_pago_gc") < as_of)
    unpaid = with_unpaid_flag(due_bills, tables[PAYMENTS]).filter("is_unpaid")
    return _aggregate_debts(
        unpaid, F.col("numrun_rpgc").alias("numrun"), "monto_total_gc", "fecha_pago_gc"
    )


def _aggregate_debts(
    debts: DataFrame, group_key: Column, amount_col: str, due_date_col: str
) -> DataFrame:
    return debts.groupBy(group_key).agg(
        F.sum(amount_col).alias("amount"),
        F.count("*").alias("debts"),
        F.min(due_date_col).cast("date").alias("oldest_due"),
    )
