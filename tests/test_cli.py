import pytest

from tests.support import assert_same_rows
from txnscore import cli
from txnscore.queries import evaluation, scoring
from txnscore.sources.run_log import RunLog
from txnscore.sources.tables import table_path


@pytest.mark.parametrize("command", [[], *([name] for name in cli.COMMANDS)])
def test_help_prints_usage_for_every_command(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: txnscore" in capsys.readouterr().out


@pytest.mark.parametrize(
    "tree_count",
    [[], ["--num-trees", "0"], ["--num-trees", "2.5"], ["--num-trees", "ten"]],
)
def test_experiment_requires_positive_integer_tree_count(capsys, tree_count):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "experiment",
                "--transactions",
                "anywhere",
                "--log",
                "anywhere",
                *tree_count,
            ]
        )
    assert (
        exc_info.value.code == 2
        and "--num-trees" in capsys.readouterr().err.splitlines()[-1]
    )


def test_sweep_logs_one_run_per_tree_count(spark, hostile_dir, tmp_path):
    transactions_path = table_path(hostile_dir, "card_transactions")
    cli.main(
        [
            "sweep",
            "--transactions",
            transactions_path,
            "--log",
            str(tmp_path),
            "--tree-counts",
            "1",
            "2",
        ]
    )
    assert sorted(
        row.num_trees for row in RunLog(spark, str(tmp_path)).entries().collect()
    ) == [1, 2]


def test_batch_and_streaming_predictions_match(spark, hostile_dir, tmp_path):
    model_path = table_path(hostile_dir, "forest_nodes")
    requests_path = table_path(hostile_dir, "score_requests")
    cli.main(
        [
            "predict",
            "--model",
            model_path,
            "--requests",
            requests_path,
            "--output",
            str(tmp_path),
        ]
    )
    cli.main(
        [
            "stream",
            "--kind",
            "responses",
            "--model",
            model_path,
            "--inbox",
            requests_path,
            "--output",
            str(tmp_path),
        ]
    )

    for subdir in ("responses", "table"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / subdir)),
            scoring.score_requests(spark, hostile_dir),
        )


def test_query_writes_or_prints_result(spark, hostile_dir, tmp_path, capsys):
    command = ["query", "--name", "misclassified_count", "--data", hostile_dir]
    cli.main([*command, "--output", str(tmp_path)])
    cli.main(command)

    written_df = spark.read.parquet(str(tmp_path / "misclassified_count"))
    assert_same_rows(written_df, evaluation.misclassified_count(spark, hostile_dir))
    assert "never scored" in capsys.readouterr().out
