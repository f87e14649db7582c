"""End-to-end tests for the corpus CLI commands. All texts and chat turns are synthetic."""

import pytest

from tests.llm.corpus import documents, random_text
from txnscore.llm import cli, queries
from txnscore.llm.token_files import SequenceReader
from txnscore.sources.small import create_local_df

LINE = random_text(1, 12)


@pytest.fixture
def docs(spark, tmp_path):
    documents(spark, [(1, LINE), (2, f"{LINE}!\nits own"), (3, None)]).write.parquet(
        str(tmp_path / "docs")
    )
    return tmp_path / "docs"


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "FOLDER" in capsys.readouterr().out


def test_passes_options_to_operator_and_never_overwrites_output(spark, docs, tmp_path):
    output_dir = str(tmp_path / "out")
    run("dedup-lines", docs=docs, max_edits=0, output=output_dir)
    with pytest.raises(FileExistsError):
        run("dedup-lines", docs=docs, output=output_dir)
    assert (
        spark.read.parquet(output_dir).filter("doc_id = 2").first().text
        == f"{LINE}!\nits own"
    )


@pytest.mark.parametrize("classifier, predicted", [("toxicity", 0), ("quality", 1)])
def test_score_command_uses_model_from_fit_command(
    spark, docs, tmp_path, classifier, predicted
):
    labels_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in ("labels", "model", "out")
    )
    create_local_df(
        spark, [(1, 0, 1), (3, 0, 0)], "doc_id long, toxic int, quality int"
    ).write.parquet(labels_dir)
    run(f"fit-{classifier}", docs=docs, labels=labels_dir, output=model_dir)
    run(f"score-{classifier}", docs=docs, model=model_dir, output=output_dir)
    assert (
        spark.read.parquet(output_dir).filter("doc_id = 1").first().predicted
        == predicted
    )


def test_packed_sequences_and_token_files_have_equal_token_counts(
    spark, docs, tmp_path
):
    common_options = {
        "docs": docs,
        "tokenizer_path": queries.tokenizer_path(),
        "end_id": 0,
    }
    run("pack", **common_options, output=tmp_path / "packed")
    run("write-tokens", **common_options, folder=tmp_path / "tokens")

    (packed,) = spark.read.parquet(str(tmp_path / "packed")).collect()
    masks = (
        sequence["attention_mask"].flatten()
        for sequence in SequenceReader(str(tmp_path / "tokens"))
    )
    assert sorted(packed.doc_ids) == [1, 2, 3] and sum(packed.lengths) == sum(
        mask.true_count for mask in masks
    )


def test_format_chats_renders_event_log(spark, tmp_path):
    events = [(1, 0, 1, "message", "assistant", "Hel"), (1, 0, 2, "delta", None, "lo")]
    schema = "conv_id long, turn int, seq long, kind string, role string, text string"
    create_local_df(spark, events, schema).write.parquet(str(tmp_path / "log"))
    run("format-chats", events=tmp_path / "log", output=tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out")).first().text
        == "<s>assistant<sep>Hello</s>"
    )


def test_searches_saved_index_and_measures_recall(spark, tmp_path, capsys):
    vectors_dir, index_dir, output_dir = (
        str(tmp_path / name) for name in ("vectors", "index", "out")
    )
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    create_local_df(spark, rows, "vec_id long, embedding array<double>").write.parquet(
        vectors_dir
    )
    run("index-vectors", vectors=vectors_dir, output=index_dir)
    run(
        "search-vectors",
        index=index_dir,
        queries=vectors_dir,
        count=1,
        output=output_dir,
    )
    run("measure-recall", index=index_dir, queries=vectors_dir, count=1)

    assert {
        row.query_id: row.vec_id for row in spark.read.parquet(output_dir).collect()
    } == {1: 2, 2: 1, 3: 2}
    assert capsys.readouterr().out.strip() == "1.0"
