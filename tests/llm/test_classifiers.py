"""Tests for the toxicity and quality classifiers. The abusive and low-quality texts are synthetic."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.kernels import insults
from txnscore.llm.kernels.line_crf import forward_backward
from txnscore.llm.kernels.text import Texts
from txnscore.llm.model_store import (
    load_quality,
    load_toxicity,
    save_quality,
    save_toxicity,
)
from txnscore.llm.quality import fit_quality, score_quality
from txnscore.llm.toxicity import fit_toxicity, score_toxicity
from txnscore.sources.small import create_local_df


def abusive(seed: int, endings=("a", "en", "ish")) -> str:
    return " ".join(
        f"{random_text(seed + 1000 * i, 15)} grumbl{ending}"
        for i, ending in enumerate(endings)
    )


def low_quality_text(seed: int) -> str:
    return random_text(seed, 30).replace(" ", "### ")


def make_labelled_docs(spark, label_col: str, text_generators: dict):
    """Return documents and labels with 25% positives, plus a few edge-case rows in each DataFrame."""
    classes = [int(doc_id % 4 == 0) for doc_id in range(240)]
    docs = documents(
        spark,
        [
            *(
                (doc_id, text_generators[label](doc_id))
                for doc_id, label in enumerate(classes)
            ),
            *make_edge_case_rows(50),
        ],
    )
    labels = [*enumerate(classes), (0, 1), (900, None), (901, 7), (None, 1), (5000, 1)]
    return with_conflicting_columns(docs, label_col), create_local_df(
        spark, labels, f"doc_id long, {label_col} int"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_toxicity(
        *make_labelled_docs(
            spark, "toxic", {0: lambda seed: random_text(seed, 48), 1: abusive}
        ),
        num_trees=3,
    )


@pytest.fixture(scope="module")
def toxicity(toxicity_model):
    return lambda docs: score_toxicity(docs, toxicity_model)


@pytest.fixture(scope="module")
def quality_model(spark):
    text_generators = {
        0: lambda seed: f"{low_quality_text(seed)}\n{low_quality_text(-seed)}",
        1: lambda seed: f"{random_text(seed, 30)}\n{random_text(seed + 1, 9)}",
    }
    return fit_quality(*make_labelled_docs(spark, "quality", text_generators))


@pytest.fixture(scope="module")
def quality(quality_model):
    return lambda docs: score_quality(docs, quality_model)


def test_detects_unseen_and_obfuscated_variants_of_known_insults(spark, toxicity):
    texts = [
        random_text(7001, 48),
        abusive(7002, ("ed", "ing", "er")),
        abusive(7003).upper(),
    ]
    texts.append(f"{random_text(7004, 45)} you stup1d id!ot, m0ron")
    assert [
        row.predicted for row in toxicity(documents(spark, enumerate(texts))).collect()
    ] == [0, 1, 1, 1]


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality):
    lines = [
        random_text(1, 40),
        random_text(2, 40),
        low_quality_text(3),
        low_quality_text(4),
        random_text(5, 40),
        random_text(6, 40),
    ]
    (result,) = quality(documents(spark, [(1, "\n".join(lines))])).collect()

    assert [score > 0.5 for score in result.line_scores] == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    weights = [len(line.encode()) for line in lines]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=weights), abs=0.01
    )


@pytest.mark.parametrize("classifier", ["toxicity", "quality"])
def test_edge_case_scores_depend_only_on_text(spark, request, classifier):
    score = request.getfixturevalue(classifier)
    rows = make_edge_case_rows()
    results = score(
        with_conflicting_columns(documents(spark, rows), "score", "predicted")
    ).collect()

    assert_columns_preserved(results, rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    assert len({(row.text or "", row.score) for row in results}) == len(
        {text or "" for _, text in rows}
    )
    assert score(documents(spark, [])).collect() == []


def test_models_fitted_on_empty_labels_accept_all_documents(spark):
    docs = documents(spark, make_edge_case_rows(5))
    labels = create_local_df(spark, [], "doc_id long, toxic int, quality int")

    assert {
        row.predicted
        for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    } == {0}
    assert {
        row.predicted
        for row in score_quality(docs, fit_quality(docs, labels)).collect()
    } == {1}


@pytest.mark.parametrize(
    "fitted, fit, save, load, score",
    [
        ("toxicity_model", fit_toxicity, save_toxicity, load_toxicity, score_toxicity),
        ("quality_model", fit_quality, save_quality, load_quality, score_quality),
    ],
    ids=["toxicity", "quality"],
)
def test_save_and_load_preserves_scores(
    spark, request, tmp_path, fitted, fit, save, load, score
):
    docs = documents(
        spark, [(1, abusive(7002)), (2, low_quality_text(3)), *make_edge_case_rows(50)]
    )
    untrained_model = fit(
        docs, create_local_df(spark, [], "doc_id long, toxic int, quality int")
    )
    for name, model in (
        ("fitted", request.getfixturevalue(fitted)),
        ("unfitted", untrained_model),
    ):
        save(spark, model, str(tmp_path / name))
        assert (
            score(docs, load(spark, str(tmp_path / name))).collect()
            == score(docs, model).collect()
        )

    with pytest.raises(FileExistsError):
        save(spark, untrained_model, str(tmp_path / "fitted"))


def test_load_rejects_incomplete_save_or_wrong_model_type(
    spark, tmp_path, toxicity_model
):
    toxicity_model.trees.save(str(tmp_path / "half" / "trees"))
    save_quality(spark, None, str(tmp_path / "other"))
    for name in ("half", "other"):
        with pytest.raises(FileNotFoundError, match="no finished toxicity model"):
            load_toxicity(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.toxicity_scores, "toxic", (0, 5), 0.93),
        (queries.quality_scores, "quality", (1, 3), 0.97),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, fold, accuracy
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = np.array(
        [
            zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
            for doc_id in labels.doc_id
        ]
    )
    labels.assign(**{label: (labels[label] + held_out) % 2}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = labels.merge(query(spark, str(tmp_path)).toPandas())

    assert (scored_df.held_out == held_out).all()
    assert (scored_df.predicted == scored_df[label])[held_out].mean() >= accuracy


def test_toxicity_features_are_independent_of_batching():
    texts = [
        "you",
        "idiot",
        "",
        "aa",
        "a",
        "b1",
        "c",
        "You utter moron!!",
        "moron, far away from you",
    ]
    lexicon = insults.Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    unbatched_features = [
        insults.features(Texts.of(pa.array([text])), lexicon)[0] for text in texts
    ]
    np.testing.assert_array_equal(
        insults.features(Texts.of(pa.array(texts)), lexicon), unbatched_features
    )


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 9)
    bounds = np.array([0, 3, 4, 9])
    marginals, same_label_probs = forward_backward(scores, 1.3, bounds)

    for start, end in itertools.pairwise(bounds):
        labellings = np.array(list(itertools.product((0, 1), repeat=end - start)))
        same_label = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ scores[start:end] + 1.3 * same_label.sum(axis=1))
        np.testing.assert_allclose(
            marginals[start:end], weights @ labellings / weights.sum()
        )
        np.testing.assert_allclose(
            same_label_probs[start:end], [0, *(weights @ same_label / weights.sum())]
        )
