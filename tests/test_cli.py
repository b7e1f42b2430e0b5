"""Tests for the CLI and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ratewright import Book, cli, session
from ratewright.jobs.feeds import ClaimTable, PolicyTable
from ratewright.plans.catalog import PLANS
from tests.compare import assert_matches_reference_sql
from tests.samples import change, policy, table, write_delivery, write_tables


def test_list_describes_every_plan(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_build_can_be_tested_exported_and_queried(
    warehouse, hostile_book, tmp_path, capsys
):
    landing_dir = write_delivery(
        tmp_path / "in", [policy(n) for n in range(90)], [(1, 50.0)]
    )
    assert (
        cli.main(["build", landing_dir, warehouse.root, "--regions", hostile_book]) == 0
    )
    assert cli.main(["test", warehouse.root, warehouse.root]) == 0
    assert cli.main(["export", warehouse.root, str(tmp_path / "csv")]) == 0
    assert (
        (tmp_path / "csv" / "mart_by_age.csv")
        .read_text()
        .startswith("accident_year,age_band,")
    )
    assert (
        cli.main(["sql", "SELECT sum(policy_count) FROM mart_heatmap", warehouse.root])
        == 0
    )
    assert " 90|" in capsys.readouterr().out


def test_failed_data_tests_set_exit_code_and_write_failing_rows(
    spark, warehouse, hostile_book, capsys
):
    assert cli.main(["test", hostile_book, warehouse.root]) == cli.EXIT_TESTS_FAILED
    [path] = [
        token for token in capsys.readouterr().out.split() if "valid_regions" in token
    ]
    assert_matches_reference_sql(
        spark.read.parquet(path), hostile_book, "check_valid_regions"
    )


@pytest.mark.parametrize("command", ["publish", "refresh", "backfill"])
def test_failed_quality_gate_returns_blocked_exit_code(warehouse, small_book, command):
    assert (
        cli.main([command, small_book, warehouse.root, "--baseline", "99999"])
        == cli.EXIT_BLOCKED
    )
    assert not list(Path(warehouse.root).rglob("mart_*"))
    assert cli.main([command, small_book, warehouse.root]) == 0
    assert len(list(Path(warehouse.root).rglob("mart_*"))) == 3


def test_merge_commands_upsert_feeds(spark, warehouse, hostile_book):
    policy_feed_path, claim_feed_path = (
        f"{hostile_book}/{kind}_feed.parquet" for kind in ("policy", "claim")
    )
    assert (
        cli.main(["merge-policies", hostile_book, warehouse.root, policy_feed_path])
        == 0
    )
    assert cli.main(["merge-claims", warehouse.root, claim_feed_path]) == 0
    tables_by_plan = {
        "policy_feed_upsert": PolicyTable(
            warehouse, Book.open(spark, hostile_book).regions
        ),
        "claim_feed_upsert": ClaimTable(warehouse),
    }
    for plan_name, merged_table in tables_by_plan.items():
        assert_matches_reference_sql(merged_table.read(), hostile_book, plan_name)


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("run thin_cells {tables}", "thin_cells"),
        ("update-heatmap {tables} {store} {landing}", "incremental_mart_refresh"),
        ("check-delivery {tables} {store} {landing}", "delivery_volume_drift"),
        ("stream feed_quality {tables} {store} {landing}", "stream_feed_quality"),
    ],
)
def test_output_option_writes_results_to_parquet(
    spark, warehouse, hostile_book, tmp_path, command, result
):
    paths = {
        "tables": hostile_book,
        "store": warehouse.root,
        "landing": str(tmp_path / "in"),
    }
    spark.read.parquet(f"{hostile_book}/policy_feed.parquet").write.parquet(
        paths["landing"]
    )
    args = [token.format(**paths) for token in command.split()]
    assert cli.main([*args, "--output", str(tmp_path / "out")]) == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_reference_sql(output_df, hostile_book, result)


def test_low_volume_delivery_returns_failure_exit_code(
    spark, warehouse, hostile_book, tmp_path
):
    exit_codes = []
    for night, row_count in enumerate([20, 18, 15]):
        records = [
            change(100 * night + n, n, hour=24 * night) for n in range(row_count)
        ]
        delivery_path = str(tmp_path / f"night-{night}")
        table(spark, "policy_feed", records).write.parquet(delivery_path)
        exit_codes.append(
            cli.main(["check-delivery", hostile_book, warehouse.root, delivery_path])
        )
    assert exit_codes == [0, 0, cli.EXIT_TESTS_FAILED]


@pytest.fixture
def changed_book(tmp_path_factory) -> str:
    """Write one policy and a change that nulls its bonus-malus at 09:00 on 2019-12-01."""
    tables = {
        "raw_policies": [policy(1)],
        "policy_feed": [change(1, 1, 9, bonusmalus=None)],
    }
    return write_tables(tmp_path_factory.mktemp("changed"), tables)


def test_show_history_supports_point_in_time_queries(
    spark, warehouse, changed_book, tmp_path
):
    path_args = [changed_book, warehouse.root]
    output_path = str(tmp_path / "out")
    assert (
        cli.main(["keep-history", *path_args, f"{changed_book}/policy_feed.parquet"])
        == 0
    )
    as_of_args = ["--as-of", "2019-12-01T08:59Z"]
    assert (
        cli.main(["show-history", *path_args, *as_of_args, "--output", output_path])
        == 0
    )
    assert [row.bonus_malus for row in spark.read.parquet(output_path).collect()] == [
        50
    ]


def test_blocked_nightly_run_returns_blocked_exit_code(warehouse, changed_book):
    assert (
        cli.main(["nightly", changed_book, warehouse.root, "2019-12-01"])
        == cli.EXIT_BLOCKED
    )


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = fake_cluster_session(
        {session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.new_scratch_path(cluster_session, "marts").startswith(
        "hdfs:///shared/marts-"
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_checkpoint_dir(fake_cluster_session({}))
