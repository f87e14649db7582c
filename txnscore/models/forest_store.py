"""Forest persistence: Spark ML model directories and Parquet node tables keyed by model name.

Each save writes the next numbered version under the model path, which becomes current only once its commit marker
exists. An interrupted save therefore leaves the old or the new version loadable, even without atomic renames.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscore.models.forest import NODE_COLUMNS, Forest
from txnscore.schema import FOREST_NODE_SCHEMA, MODEL_FEATURES
from txnscore.sources import files
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.small import collect_as_arrow
from txnscore.sources.tables import read_parquet

SERVING_MODEL = "serving"

# Every task holds the entire forest in memory, at 40 bytes per node.
MAX_NODES = 2_000_000

# Parquet readers ignore underscore-prefixed names, so versions can share a directory with a node table.
_VERSION_PREFIX = "_version-"
_WHOLE_MARKER = "_WHOLE"

_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


def collect_forests(
    nodes_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, Forest]:
    """Collect a node table into forests keyed by `model_name`."""
    table = collect_as_arrow(
        nodes_df.select("model_name", *NODE_COLUMNS), MAX_NODES, "forest nodes"
    )
    model_names = sorted(pc.unique(table["model_name"]).to_pylist())
    return {
        name: _forest(table.filter(pc.field("model_name") == name), features)
        for name in model_names
    }


def get_forest_by_name(
    nodes_df: DataFrame,
    name: str = SERVING_MODEL,
    features: Sequence[str] = MODEL_FEATURES,
) -> Forest:
    """Return the named forest from a node table; raise `LookupError` if it is missing."""
    forests = collect_forests(nodes_df.filter(col("model_name") == name), features)
    if not forests:
        raise LookupError(f"there is no stored forest named {name!r}")
    return forests[name]


def save_forest_model(model: PipelineModel, path: str) -> None:
    """Save a fitted forest and its feature order as the current version, retaining older versions for rollback."""
    spark = SparkSession.active()
    files.check_safe_to_overwrite(
        spark, path, ("metadata", "stages", "data", "treesMetadata", "part-")
    )
    versions = [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in files.list_names(spark, path, _VERSION_PREFIX)
    ]
    version_path = f"{path}/{_VERSION_PREFIX}{max(versions, default=0) + 1:08d}"
    model.save(version_path)
    files.write_text(spark, f"{version_path}/{_WHOLE_MARKER}", "")


def current_version(spark: SparkSession, path: str) -> str:
    """Return the Spark ML pipeline directory of the latest committed version, or `path` if there is none."""
    version_paths = (
        f"{path}/{name}"
        for name in reversed(files.list_names(spark, path, _VERSION_PREFIX))
    )
    return next(
        (
            candidate
            for candidate in version_paths
            if files.exists(spark, f"{candidate}/{_WHOLE_MARKER}")
        ),
        path,
    )


def load_forest(spark: SparkSession, path: str, name: str = SERVING_MODEL) -> Forest:
    """Load the forest at `path`; raise an error if there is none.

    The path may hold `save_forest_model` output, a standalone Spark ML forest, or a Parquet node table, from
    which the forest is selected by `name`. The last two formats are read with the default feature order.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no stored model at {path}")
    path = current_version(spark, path)
    if stages := files.list_names(spark, f"{path}/stages"):
        if len(stages) != 2:
            raise ValueError(
                f"the model at {path} is not a feature assembler followed by a forest"
            )
        assembler_path, classifier_path = (f"{path}/stages/{stage}" for stage in stages)
        return _read_classifier(
            spark, classifier_path, VectorAssembler.load(assembler_path).getInputCols()
        )
    if files.exists(spark, f"{path}/treesMetadata"):
        (n_features,) = (
            spark.read.schema("numFeatures int").json(f"{path}/metadata").first()
        )
        if n_features != len(MODEL_FEATURES):
            raise ValueError(
                f"the forest at {path} takes {n_features} features but doesn't say which"
            )
        return _read_classifier(spark, path, MODEL_FEATURES)
    return get_forest_by_name(read_parquet(spark, path, FOREST_NODE_SCHEMA), name)


def as_forest(spark: SparkSession, model: PipelineModel) -> Forest:
    """Convert a fitted model to a `Forest` by saving it, as Spark ML exposes node class weights only when saved."""
    assembler, classifier = model.stages
    path = new_scratch_path(spark, "forest")
    classifier.save(path)
    return _read_classifier(spark, path, assembler.getInputCols())


def _read_classifier(spark: SparkSession, path: str, features: Sequence[str]) -> Forest:
    raw_df = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    is_supported_sql = "split.numCategories < 0 AND size(impurityStats) = 2"
    raise_error_sql = (
        "raise_error('only two-class forests on numeric features can be loaded')"
    )
    nodes_df = raw_df.selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild AS left_child",
        "rightChild AS right_child",
        "split.featureIndex AS feature_index",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        f"if({is_supported_sql}, impurityStats[0], {raise_error_sql}) AS normal_weight",
        "get(impurityStats, 1) AS fraud_weight",
    )
    return _forest(collect_as_arrow(nodes_df, MAX_NODES, "forest nodes"), features)


def _forest(nodes: pa.Table, features: Sequence[str]) -> Forest:
    sorted_nodes = nodes.select(NODE_COLUMNS).sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )
    return Forest(tuple(features), sorted_nodes)
