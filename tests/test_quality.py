"""Tests for detecting key violations and recovery drills that never inject their failure."""

import pytest

from cuadre.plans.quality.checks import source_key_check
from cuadre.plans.runs import RunResult, run_recovery_drill
from tests.support import make_records, rows_of, write_tables


def test_key_check_flags_null_duplicate_and_conflicting_keys(spark, tmp_path):
    invalid_tables = {
        "tarjeta_cliente": make_records("nro_tarjeta numrun", (1, 5), (1, 5), (2, 5)),
        "cliente": make_records("nro_cliente numrun", (1, 5), (2, 5)),
        "persona": make_records("numrun", (None,)),
        "atencion": make_records("ate_id costo", (1, 10), (1, 10), (1, None)),
        "solicitud": make_records("id_solicitud", (1,), (1,)),
    }
    report_df = source_key_check(spark, write_tables(tmp_path, invalid_tables))
    assert rows_of(report_df.filter("NOT sound").drop("sound")) == [
        ("atencion", "ate_id", 3, 0, 1, 1),
        ("cliente", "numrun", 2, 0, 0, 1),
        ("persona", "numrun", 1, 1, 0, 0),
        ("tarjeta_cliente", "nro_tarjeta", 3, 0, 1, 0),
    ]


def test_recovery_drill_raises_if_failure_is_never_injected(warehouse):
    with pytest.raises(RuntimeError, match="never wrote other_table"):
        run_recovery_drill(
            lambda _: RunResult("idle", {}, {}), warehouse, stop_before="other_table"
        )
