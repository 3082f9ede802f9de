from datetime import datetime
from pathlib import Path

import pytest

from authlens.cli import build_parser, main
from authlens.jobs import get_all_jobs
from authlens.rules import Rule
from authlens.schema import LOGIN_FEED, LOGINS, USER_ACCOUNTS
from tests.helpers import (
    make_attempt,
    write_stream_file,
    make_failures_at,
    populate_store,
    user,
    collect_values,
    write_tables,
)


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_jobs_md_is_up_to_date():
    jobs_md = (Path(__file__).parent.parent / "JOBS.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert (
            f"| `{name}` | {job.__doc__.splitlines()[0].replace('``', '`')}" in jobs_md
        )


def test_parses_options_by_type():
    command = (
        "scan_failed_logins in --as-of 2025-01-02T03:04 --rule 3/60 --skip-alerted"
    )
    args = build_parser().parse_args(command.split())
    assert (args.data_dir, args.store_dir, args.skip_alerted) == ("in", None, True)
    assert (args.as_of, args.rule) == (datetime(2025, 1, 2, 3, 4), Rule(3, 60))


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", {LOGINS: make_failures_at(0, 1, 2)})
    output_dir = tmp_path / "out"
    argv = [
        "bruteforce_alerts",
        input_dir,
        "--rule",
        "2/60",
        "--output",
        str(output_dir),
    ]
    main(argv)
    assert collect_values(spark.read.parquet(str(output_dir)), "log_id") == [2, 3]
    with pytest.raises(Exception, match="already exists"):
        main(argv)


def test_watch_command_prints_summary(store, tmp_path, capsys):
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    write_stream_file(
        tmp_path / "feed", LOGIN_FEED, [make_attempt(n, 0) for n in range(6)]
    )
    main(["watch", store.root, str(tmp_path / "feed"), "--once"])
    assert "|6|2|User1|192.0.2.1|" in capsys.readouterr().out.replace(" ", "")
