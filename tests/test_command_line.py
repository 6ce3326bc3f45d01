from datetime import UTC, datetime

import pytest

from knotwork import __main__ as command_line
from knotwork.jobs import catalog


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job", "in"], "no job"),
        (["initial_view"], "SOURCE is required"),
        (["initial_view", "in", "--set", "size=3"], "limit, output_dir"),
        (["initial_view", "in", "--set", "limit=many"], "cannot read 'many'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert message in capsys.readouterr().err


def test_all_jobs_are_listed(capsys):
    command_line.main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        catalog()
    )


def test_runs_job_and_saves_result(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "chat_last_turns",
            awkward_dir,
            "--set",
            "limit=1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.turn_no for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1}


def test_default_ttl_vector_size_and_as_of():
    defaults = {
        name: command_line.get_generic_defaults(job) for name, job in catalog().items()
    }
    assert defaults["chat_apply_calls"] == {"ttl_seconds": None}
    assert defaults["provision_stores"] == {"vector_size": 3072}
    assert (
        abs(
            defaults["cache_purge_expired"]["as_of"] - datetime.now(UTC)
        ).total_seconds()
        < 60
    )
