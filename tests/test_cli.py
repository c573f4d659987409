"""Tests for the CLI and option parsing."""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from cuadre import cli
from cuadre.cli import EXIT_NOT_PUBLISHED, main
from cuadre.functions.rules import Tier
from cuadre.options import parse_option
from cuadre.plans.cards.points import PointsRules
from cuadre.plans.loans.deferral_rules import SCHEDULE, DeferralRules, ProductRule
from cuadre.sources.tables import Tables


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("2026-03-01", date | None, date(2026, 3, 1)),
        ("12.3-k", str, "12.3-k"),
        ("0.5", float, 0.5),
        ("[2025, 2026]", Sequence[int], (2025, 2026)),
        ("[100, 131, 10]", range, range(100, 131, 10)),
        ('{"A B" = 5}', Mapping[str, int], {"A B": 5}),
        (
            "{tiers = [{low = 1, value = 2}]}",
            PointsRules,
            PointsRules(tiers=(Tier(1, None, 2),)),
        ),
    ],
)
def test_options_are_parsed_to_parameter_type(text, kind, value):
    assert parse_option(text, kind) == value


def test_rules_file_rates_are_parsed_as_exact_decimals(tmp_path):
    file = tmp_path / "rules.toml"
    file.write_text('[[products]]\nword = "A"\nlabel = "B"\nsurcharge = 0.007\n')
    rules = parse_option(f"@{file}", DeferralRules)
    assert rules.products == (ProductRule("A", "B", Decimal("0.007")),)


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        (["--run-date", "2026"], "2026 is not a date"),
        (["--rules", "{bonus = 1}"], "no setting bonus"),
        (["--rules", "{tiers = [{low = 2, high = 1}]}"], "tier 1 is inverted"),
    ],
)
def test_invalid_options_exit_before_job_starts(capsys, option, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "card_points", "--source", "in", "--output", "out", *option])
    assert complaint in capsys.readouterr().err


def test_exit_code_reflects_publish_status(spark, awkward, tmp_path, capsys):
    job_args = [
        "run",
        "employee_logins",
        "--source",
        str(awkward),
        "--output",
        str(tmp_path),
    ]
    assert main(job_args) == EXIT_NOT_PUBLISHED
    assert json.loads(capsys.readouterr().out)["published"] is False
    assert main([*job_args, "--required-ids", "[0]"]) == 0
    assert main(["table", "usuario_clave", "--output", str(tmp_path)]) == 0
    assert "nombre_usuario" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_query_export_writes_all_rows(spark, awkward, tmp_path, file_format):
    export_path = str(tmp_path / "export")
    query_args = [
        "query",
        "patient_age_discounts",
        "--source",
        str(awkward),
        "--on",
        "2030-01-01",
    ]
    assert main([*query_args, "--to", export_path, "--format", file_format]) == 0
    exported = spark.read.load(export_path, file_format, header=True, sep=";")
    assert exported.count() == Tables(spark, awkward)["persona"].count()


def test_stream_processes_available_input_and_terminates(
    spark, awkward, tmp_path, warehouse
):
    Tables(spark, awkward)["solicitud"].write.parquet(str(tmp_path / "solicitud"))
    path_args = [
        "--source",
        str(awkward),
        "--feed",
        str(tmp_path),
        "--output",
        warehouse.root.path,
    ]
    assert main(["stream", "loyalty_enrolment", *path_args]) == 0
    assert warehouse.read("loyalty_enrolments").count() > 0


def test_run_date_defaults_to_today(spark, awkward, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "date", SimpleNamespace(today=lambda: date(2031, 3, 1)))
    path_args = ["--source", str(awkward), "--output", str(tmp_path)]
    assert main(["run", "loyalty_rewards", *path_args]) == 0
    assert json.loads(capsys.readouterr().out)["year"] == 2030
    with pytest.raises(SystemExit, match="2"):
        main(["run", "fee_period", *path_args])
    assert "--period" in capsys.readouterr().err


def test_rejected_request_prints_reason_and_exits_nonzero(
    spark, awkward, tmp_path, capsys
):
    path_args = ["--source", str(awkward), "--output", str(tmp_path)]
    request_args = ["--request", "1", "--typed-run", "nonsense"]
    assert (
        main(["run", "reward_request", *path_args, *request_args]) == EXIT_NOT_PUBLISHED
    )
    assert json.loads(capsys.readouterr().out)["refusals"] == [
        "request 1 is refused: invalid_run"
    ]
    request_args = ["--request", '{id_solicitud = 2, tipo = "RECLAMO"}']
    assert (
        main(["run", "loan_counter", *path_args, *request_args]) == EXIT_NOT_PUBLISHED
    )
    assert "unknown_type" in capsys.readouterr().out


def test_sql_and_report_commands_read_published_tables(
    spark, awkward, warehouse, capsys
):
    with warehouse.release() as release:
        schedule = release.replace(SCHEDULE, Tables(spark, awkward)[SCHEDULE])
    output_args = ["--output", warehouse.root.path]
    loan_id = schedule.first().nro_solic_credito
    assert main(["sql", f"SELECT count(*) AS n FROM {SCHEDULE}", *output_args]) == 0
    assert f"|{schedule.count()}|" in capsys.readouterr().out
    assert main(["report", "tails", "--loans", f"[{loan_id}, -77]", *output_args]) == 0
    assert f"|1      |{loan_id} " in capsys.readouterr().out
