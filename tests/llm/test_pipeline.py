"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.sources.small import create_local_df

ITEM = random_text(5001, 30)
FOOTER = random_text(5002, 10)
LABELLED_DOCS = [
    (n, random_text(2000 + n, 5 + n) + " you stupid idiot, moron" * (n % 4 == 0))
    for n in range(160)
]
INJECTED_DOCS = [
    (200, f"{random_text(200, 50)}\n{FOOTER}"),
    (201, f"{random_text(201, 50)}\n{FOOTER}!"),
    (202, FOOTER),
    (203, f"{random_text(200, 50)} {FOOTER} and more"),
    (204, f"{random_text(204, 50)} {ITEM}"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels_df = create_local_df(
        spark,
        [(n, int(n % 4 == 0)) for n, _ in LABELLED_DOCS],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_preserves_unaffected_data(
    spark, data_dir, monkeypatch
):
    rows = [*LABELLED_DOCS, *INJECTED_DOCS, *make_edge_case_rows(3000)]
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "predicted", "n_lines", "component_id", "contaminated"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    packing_input = []

    def capture_and_pack(session, filtered_df, input_dir):
        assert filtered_df.dtypes == docs_df.dtypes
        packing_input.extend(filtered_df.collect())
        return corpus_pipeline.pack_sequences(session, filtered_df, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("packing", capture_and_pack)],
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    expected = set(rows) - set(LABELLED_DOCS[::4]) - set(INJECTED_DOCS[1:]) | {
        (201, random_text(201, 50))
    }
    assert {(row.doc_id, row.text) for row in packing_input} == expected and len(
        packing_input
    ) == len(expected)
    for row in packing_input:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert all(
            row[name] == name
            for name in (*INTERNAL_COLUMN_NAMES, "score", "n_lines", "contaminated")
        )
    assert sum(row.piece == 0 for row in pieces) == len(expected)
    (ids,) = (
        np.frombuffer(row.ids, "<u4").tolist() for row in pieces if row.doc_id == 201
    )
    assert Tokenizer.from_file(queries.tokenizer_path()).decode(
        ids[:-1]
    ) == random_text(201, 50)


def test_checkpointed_run_resumes_from_failed_stage(spark, data_dir, monkeypatch):
    documents(spark, INJECTED_DOCS).write.parquet(f"{data_dir}/documents.parquet")
    calls = []

    def instrument_stage(name, stage_fn):
        def wrapper(session, docs_df, input_dir):
            calls.append(name)
            if calls == ["toxicity", "line_dedup", "near_duplicates"]:
                return docs_df.filter(
                    assert_true(col("doc_id") < 203, "the cluster is gone").isNull()
                )
            return stage_fn(session, docs_df, input_dir)

        return name, wrapper

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="the cluster is gone"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/work")
    tables = corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/work")

    assert calls == [*stage_names[:3], *stage_names[2:]]
    assert {
        name: sorted(row.doc_id for row in df.collect()) for name, df in tables.items()
    } == {
        "toxicity": [200, 201, 202, 203, 204],
        "line_dedup": [200, 201, 203, 204],
        "near_duplicates": [200, 201, 204],
        "decontamination": [200, 201],
        "packing": [200, 201],
    }


def test_contaminated_doc_is_dropped_after_inner_line_is_deduplicated(spark, tmp_path):
    first_line = random_text(5003, 20)
    inner_line = random_text(5004, 20)
    last_line = random_text(5005, 6)
    item = f"{first_line}\n{inner_line}\n{last_line}"
    input_dir = str(tmp_path)
    create_local_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    rows = [
        (n, f"{random_text(n, 40)} {item} {random_text(10 + n, 40)}") for n in (1, 2)
    ] + [(3, random_text(3, 40))]
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, rows), input_dir
    )

    assert (
        f"{first_line}\n{last_line}"
        in deduplicated_df.filter("doc_id = 2").first().text
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(
            spark, deduplicated_df, input_dir
        ).collect()
    ] == [3]


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
