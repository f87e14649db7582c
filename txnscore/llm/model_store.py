"""Save and load the toxicity and quality models, so that later batches are scored consistently.

The target folder must be empty or not yet exist. The metadata file is written last, so an interrupted save is
never mistaken for a complete model.
"""

import json

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from txnscore.llm.kernels.insults import Lexicon
from txnscore.llm.kernels.line_crf import LineField
from txnscore.llm.toxicity import ToxicityModel
from txnscore.sources import files

_METADATA_FILE = "model.json"


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a toxicity model. Its trees and calibration are written to subfolders as standard Spark ML models."""
    _require_empty_folder(spark, folder)
    metadata = {"prior": model.prior}
    if model.trees is not None:
        model.trees.save(f"{folder}/trees")
        model.calibration.save(f"{folder}/calibration")
        metadata |= {"stems": model.lexicon.stems, "evidence": model.lexicon.evidence}
    _write_metadata(spark, folder, "toxicity", metadata)


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity`. It produces the same scores as the original."""
    metadata = _read_metadata(spark, folder, "toxicity")
    if "stems" not in metadata:
        return ToxicityModel(metadata["prior"])
    return ToxicityModel(
        metadata["prior"],
        Lexicon(np.array(metadata["stems"], np.uint64), np.array(metadata["evidence"])),
        GBTClassificationModel.load(f"{folder}/trees"),
        IsotonicRegressionModel.load(f"{folder}/calibration"),
    )


def save_quality(spark: SparkSession, model: LineField | None, folder: str) -> None:
    """Save a quality model. Passing `None` records that there were no training examples."""
    _require_empty_folder(spark, folder)
    _write_metadata(spark, folder, "quality", {} if model is None else model._asdict())


def load_quality(spark: SparkSession, folder: str) -> LineField | None:
    """Load a model saved by `save_quality`. It produces the same scores as the original."""
    metadata = _read_metadata(spark, folder, "quality")
    if not metadata:
        return None
    return LineField(
        *(np.array(metadata[name]) for name in ("centres", "scales", "weights")),
        metadata["coupling"],
    )


def _require_empty_folder(spark: SparkSession, folder: str) -> None:
    if files.list_names(spark, folder):
        raise FileExistsError(f"won't store a model in {folder}, which isn't empty")


def _write_metadata(
    spark: SparkSession, folder: str, model_type: str, metadata: dict
) -> None:
    files.write_text(
        spark,
        f"{folder}/{_METADATA_FILE}",
        json.dumps({model_type: metadata}, default=np.ndarray.tolist),
    )


def _read_metadata(spark: SparkSession, folder: str, model_type: str) -> dict:
    path = f"{folder}/{_METADATA_FILE}"
    metadata_by_type = (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
    )
    if model_type not in metadata_by_type:
        raise FileNotFoundError(f"{folder} holds no finished {model_type} model")
    return metadata_by_type[model_type]
