import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas, run_sql, settings
from txnscore.plans import full_run
from txnscore.plans.stages import StageRunner
from txnscore.queries import sql_parts, training
from txnscore.sources.csv_files import HEADER
from txnscore.sources.tables import table_path


def scoring_input_paths(data_dir):
    return [
        table_path(data_dir, name) for name in ("card_transactions", "score_requests")
    ]


def test_model_trained_on_csv_ranks_new_transactions(spark, sample_dir):
    scored = to_indexed_pandas(training.full_run_job(spark, sample_dir))
    rows = brute_force.load_valid_rows(sample_dir)
    trainable_sql = f"{sql_parts.CSV_RECORDS} WHERE class_label IN (0, 1) AND {sql_parts.FEATURES_FINITE}"
    train_counts = run_sql(
        f"SELECT 7 * count(*) // 10 AS n FROM {trainable_sql} GROUP BY class_label",
        sample_dir,
    )

    assert (
        len(scored)
        == np.isfinite(brute_force.read(sample_dir)[brute_force.FEATURES])
        .all(axis=1)
        .sum()
    )
    assert set(scored.n_train) == {sum(train_counts["n"].to_pylist())}
    assert (scored.prediction == (scored.probability > 0.5)).all()
    auc = brute_force.roc_area(scored.probability[rows.index], rows.class_label)
    assert auc >= brute_force.best_single_feature_auc(rows) - 0.1


def test_scores_are_independent_of_input_partitioning(spark, tiny_dir):
    def compute_scores(min_partitions: int, max_bytes: int):
        conf = {
            "spark.sql.files.minPartitionNum": min_partitions,
            "spark.sql.files.maxPartitionBytes": max_bytes,
        }
        with settings(spark, conf):
            return training.full_run_job(spark, tiny_dir).toArrow()

    baseline_scores = compute_scores(1, 1 << 27)
    assert baseline_scores["probability"].null_count == 0
    assert_same_rows(baseline_scores, compute_scores(4, 20_000))


def test_run_resumes_from_first_incomplete_stage(
    spark, sample_dir, one_class_dir, tmp_path, monkeypatch
):
    def run_pipeline(data_dir=sample_dir):
        lines_path = table_path(data_dir, "csv_lines")
        return full_run.run_all(
            spark,
            *scoring_input_paths(data_dir),
            str(tmp_path),
            lines_path=lines_path,
            tree_counts=[2, 3],
        )

    def fail_if_called(*_, **__):
        pytest.fail("a finished stage ran again")

    def fail_during_save(*_):
        # Simulate partial output from an interrupted write.
        (tmp_path / "model" / "stages" / "half").mkdir(parents=True)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(full_run, "run_tuning", fail_during_save)
        run_pipeline()
    assert not (tmp_path / "scored").exists()

    with monkeypatch.context() as patch:
        patch.setattr(full_run, "run_land", fail_if_called)
        patch.setattr(full_run, "publish_explored", fail_if_called)
        scored = run_pipeline().toArrow()
        patch.setattr(full_run, "run_tuning", fail_if_called)
        patch.setattr(full_run, "load_forest", fail_if_called)
        assert_same_rows(run_pipeline(), scored)
    responses = spark.read.parquet(str(tmp_path / "responses")).toPandas()
    assert scored["probability"].null_count == 0
    assert len(responses) == len(brute_force.read(sample_dir, "score_requests"))
    assert (responses.error.isna() == responses.result.notna()).all()

    # New inputs restart the pipeline, which must not reuse the previous run's stale model.
    assert run_pipeline(one_class_dir).where("probability IS NOT NULL").isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "responses")).where("error IS NULL").isEmpty()
    )


def test_run_accepts_csv_directory(spark, hostile_dir, tmp_path):
    # Synthetic payments in which every feature perfectly predicts the label.
    records = [",".join([str(i % 2)] * 31) for i in range(100)]
    (tmp_path / "delivered").mkdir()
    (tmp_path / "delivered" / "payments.csv").write_text("\n".join([HEADER, *records]))
    args = (spark, *scoring_input_paths(hostile_dir), str(tmp_path / "output"))

    scored_df = full_run.run_all(
        *args, csv_dir=str(tmp_path / "delivered"), tree_counts=[2]
    )
    assert scored_df.select("n_train", "num_trees").distinct().collect() == [(70, 2)]
    with pytest.raises(ValueError, match="either"):
        full_run.run_all(*args)


def test_stage_rerun_invalidates_downstream_stages(spark, tmp_path):
    def run_stages(second_input, failing_stage=None):
        executed = []
        runner = StageRunner(spark, str(tmp_path))

        def stage(name, _):
            if name == failing_stage:
                raise ConnectionError
            executed.append(name)
            return {"made_by": name}

        for name, stage_inputs in (
            ("first", None),
            ("second", second_input),
            ("third", None),
        ):
            assert runner.run(name, stage, name, stage_inputs) == {"made_by": name}
        return executed

    assert run_stages("a") == ["first", "second", "third"]
    assert run_stages("a") == []
    assert run_stages("b") == ["second", "third"]
    with pytest.raises(ConnectionError):
        run_stages("c", failing_stage="second")
    assert run_stages("b") == ["second", "third"]
    # Simulate a truncated completion marker.
    (tmp_path / "torn.json").write_text('{"basis": ')
    assert StageRunner(spark, str(tmp_path)).run("torn", lambda: {"again": True}) == {
        "again": True
    }
