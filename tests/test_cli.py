import json
import uuid

import pytest

from instep.cli import main
from tests.helpers import PAIRS_SPEC, assert_rows_equal, feed


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


@pytest.fixture
def requests(spark, tmp_path):
    """Write a JSONL file with two requests that succeed and one that fails, and return its path."""
    feed(spark, PAIRS_SPEC, [(1, "replace", 1, 2, "x")]).rows.write.parquet(
        str(tmp_path / "feed")
    )
    payloads = [
        {"kind": "create", "spec": PAIRS_SPEC.to_dict()},
        {"kind": "batch", "source": {"feed": str(tmp_path / "feed")}},
        {"kind": "migrate", "migration": "copy_column", "column": "z", "to": "y"},
    ]
    path = tmp_path / "requests.jsonl"
    path.write_text(
        "".join(
            json.dumps({"schema": "shop", "table": "t"} | payload) + "\n\n"
            for payload in payloads
        )
    )
    return str(path)


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "backlog" in descriptions["sync_live_table"]


def test_run_command_writes_job_output(spark, data_root, tmp_path):
    main(
        [
            "run",
            "check_history_cutoff",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_session_command_exits_on_failure_and_resumes_at_failed_request(
    spark, requests, database, capsys
):
    for expected_stdout in ["done\nat batch 1\n", ""]:
        with pytest.raises(SystemExit, match="1"):
            main(
                [
                    "session",
                    requests,
                    "--mapping",
                    f"shop={database}",
                    "--journal",
                    f"{database}.answers",
                ]
            )
        captured = capsys.readouterr()
        assert captured.out == expected_stdout
        assert "no such column: 'z'" in captured.err
    assert_rows_equal(spark.table(f"{database}.t"), [(1, 2, "x")])


def test_serve_command_processes_sent_requests(spark, requests, database, tmp_path):
    inbox = str(tmp_path / "inbox")
    for offset in ["0", "3"]:
        main(["send", requests, inbox, "--after", offset])
    main(
        [
            "serve",
            inbox,
            str(tmp_path / "checkpoint"),
            "--database",
            database,
            "--journal",
            f"{database}.answers",
        ]
    )
    responses_df = spark.table(f"{database}.answers").select("request_no", "succeeded")
    assert_rows_equal(
        responses_df, enumerate([True, True, False, False, True, False], start=1)
    )
    assert_rows_equal(spark.table(f"{database}.shop__t"), [(1, 2, "x")])
