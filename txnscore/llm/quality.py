"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

Each line is scored from its own features and the features and labels of its neighbours. A document's quality is
the mean of its lines' forward-backward marginals, weighted by their length in bytes.

Labels are given per document and inherited by its lines. For training, chunks of lines from different documents
are concatenated in pairs, so the CRF also learns transitions between good and bad text. Training uses a bounded
sample. Scoring is a single pass over the full texts, without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from txnscore.llm.corpus import labelled_sample, temp_column_name, text_or_empty
from txnscore.llm.kernels.line_crf import LineField, line_features, split_lines
from txnscore.llm.kernels.text import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    iter_row_slices,
)

_RUN_LINES = 24


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 6000
) -> LineField | None:
    """Fit the quality model using `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    Samples up to `max_documents` documents, splits them into chunks of up to 24 lines, and trains on at most
    `max_documents` chunks. Null labels and labels without a matching document are ignored. Returns None if there
    are no training examples.
    """
    sample = labelled_sample(docs, labels, "quality", max_documents)
    chunks = sample.mapInArrow(
        _labelled_runs,
        "draw long, run long, label int, n_lines long, features array<double>",
    )
    sampled_chunks = (
        chunks.orderBy(xxhash64("draw", "run")).limit(max_documents).toArrow()
    )
    if not sampled_chunks.num_rows:
        return None
    n_lines = sampled_chunks["n_lines"].to_numpy()
    features = (
        pc.list_flatten(sampled_chunks["features"])
        .to_numpy()
        .reshape(n_lines.sum(), -1)
    )
    sequence_offsets = lengths_to_offsets(
        np.add.reduceat(n_lines, np.arange(0, len(n_lines), 2))
    )
    return LineField.fit(
        features,
        np.repeat(sampled_chunks["label"].to_numpy(), n_lines),
        sequence_offsets,
    )


def _labelled_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines, doc_offsets = split_lines(Texts.of(batch["text"]))
        features = line_features(lines)
        n_chunks = -(-np.diff(doc_offsets) // _RUN_LINES)
        doc_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + _RUN_LINES * chunk_indices, doc_offsets[-1]
        )
        columns = {
            "draw": batch["draw"].take(doc_indices),
            "run": chunk_indices,
            "label": batch["label"].take(doc_indices),
        }
        chunk_features = pa.ListArray.from_arrays(
            chunk_offsets * features.shape[1], features.ravel()
        )
        yield pa.record_batch(
            {**columns, "n_lines": np.diff(chunk_offsets), "features": chunk_features}
        )


def score_quality(docs: DataFrame, model: LineField | None) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5, else 0) and per-line `line_scores`.

    Scores depend only on the full text, so duplicate texts score the same regardless of values or nulls in other
    columns. A null or empty text is treated as one empty line. If `model` is None, every score is 0.5, so nothing
    is rejected. Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(Texts.of(column[rows]), model)
                for rows in iter_row_slices(column)
            ]
        )

    temp_col = temp_column_name()
    score_struct = arrow_udf(
        score_batch, "struct<score double, line_scores array<double>>"
    )(text_or_empty())
    score = col(temp_col)["score"]
    line_scores = col(temp_col)["line_scores"]
    output_columns = {
        "score": score,
        "predicted": (score >= 0.5).cast("int"),
        "line_scores": line_scores,
    }
    return (
        docs.withColumn(temp_col, score_struct)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _score_texts(texts: Texts, model: LineField | None) -> pa.StructArray:
    lines, doc_offsets = split_lines(texts)
    line_scores = (
        np.full(doc_offsets[-1], 0.5)
        if model is None
        else model.marginals(line_features(lines), doc_offsets)
    )
    weights = np.maximum(np.diff(lines.bounds), 1)
    scores = np.add.reduceat(line_scores * weights, doc_offsets[:-1]) / np.add.reduceat(
        weights, doc_offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [scores, pa.ListArray.from_arrays(doc_offsets, line_scores)],
        ["score", "line_scores"],
    )
