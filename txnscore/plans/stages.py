"""Track completed pipeline stages so that an interrupted run can resume."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from txnscore.sources import files

logger = logging.getLogger(__name__)


class StageRunner:
    """Runs stages in order, skipping those that have already completed.

    A completion marker is written only after a stage succeeds, so partial output never counts as complete. The
    marker records the stage's inputs and the run ID of the preceding stage. If either changes, the stage and
    all downstream stages are rerun.
    """

    def __init__(self, spark: SparkSession, marker_dir: str):
        self._spark = spark
        self._marker_dir = marker_dir
        self._previous_run = None

    def run(self, name: str, stage_fn: Callable[..., Any], *inputs: Any) -> Any:
        """Return the result of `stage_fn(*inputs)`, reusing the saved result if the stage has already completed.

        The inputs and result are stored in the marker, so they must be small and JSON-serializable.
        """
        path = f"{self._marker_dir}/{name}.json"
        cache_key = json.dumps([self._previous_run, inputs])
        marker = self._read_marker(path)
        if marker.get("basis") == cache_key:
            logger.info("stage %s has already finished", name)
        else:
            logger.info("running stage %s", name)
            if marker:
                files.write_text(self._spark, path, "{}")
            marker = {
                "basis": cache_key,
                "run": uuid.uuid4().hex,
                "result": stage_fn(*inputs),
            }
            files.write_text(self._spark, path, json.dumps(marker))
        self._previous_run = marker["run"]
        return marker["result"]

    def _read_marker(self, path: str) -> dict:
        if not files.exists(self._spark, path):
            return {}
        try:
            return json.loads(files.read_text(self._spark, path))
        except json.JSONDecodeError:
            return {}
