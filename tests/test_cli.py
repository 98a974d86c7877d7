import inspect

import pandas as pd
import pytest

from loanloom import cli
from loanloom.jobs import JOBS


def parse(*args):
    return vars(cli.build_parser().parse_args(args))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "job, budget",
    [
        (
            "fold_learning_curves",
            {"slow_round_cap": 10_000, "round_cap": 10_000, "patience": 100},
        ),
    ],
)
def test_python_api_and_cli_default_to_full_training_budget(job, budget):
    parameters = inspect.signature(JOBS[job]).parameters
    assert {name: parameters[name].default for name in budget} == budget
    assert parse(job, "in", "out").items() >= budget.items()


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        parse("score_with_saved_scorer", "in")
    assert "--scorer-dir" in capsys.readouterr().err


def test_report_is_written_under_job_name(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        ["roc_auc", tiny_dir, str(tmp_path), "--scores", "amt_credit", "days_birth"]
    )
    assert set(pd.read_parquet(tmp_path / "roc_auc").score_name) == {
        "amt_credit",
        "days_birth",
    }
    assert "days_birth" in capsys.readouterr().out


def test_job_that_writes_its_own_output_receives_output_dir(spark, tiny_dir, tmp_path):
    cli.main(["pos_cash_features_full", tiny_dir, str(tmp_path)])
    assert "pop_cashstatus_nan_mean" in pd.read_parquet(tmp_path / "pos_cash_features")


def test_jobs_accept_csv_reader_options(spark, tmp_path):
    (tmp_path / "credit_card_balance.csv").write_bytes(b"SK_ID_CURR\n1\r\n \n1\n")
    options = ["--no-multiline", "--schema", "credit_card_balance=sk_id_curr bigint"]
    cli.main(["credit_card_features_compact", str(tmp_path), str(tmp_path), *options])
    assert pd.read_parquet(
        tmp_path / "credit_card_features_compact"
    ).values.tolist() == [[1, 2]]
