"""Persistent stage status for resuming interrupted workflows."""

from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from offblock.errors import MissingOutputError
from offblock.sources import files


class StageLog:
    """Track the latest run ID, inputs and completion status in one JSON file per stage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def run(
        self,
        stage: str,
        inputs: Any,
        stage_fn: Callable[[str], object],
        force: bool = False,
    ) -> None:
        """Call ``stage_fn`` with a run ID. Unless forced, skip a stage that already finished with the same inputs.

        ``inputs`` is any JSON value that changes when the stage's inputs do. Retrying an interrupted run
        reuses its ID, so output keyed by that ID is overwritten rather than duplicated.
        """
        last_run = self._read(stage)
        same_inputs = last_run is not None and last_run["inputs"] == inputs
        if same_inputs and last_run["finished"] and not force:
            return
        run_id = (
            last_run["run_id"]
            if same_inputs and not last_run["finished"]
            else uuid4().hex
        )
        self._write(stage, {"run_id": run_id, "inputs": inputs, "finished": False})
        stage_fn(run_id)
        self._write(stage, {"run_id": run_id, "inputs": inputs, "finished": True})

    def finished_run(self, stage: str) -> str:
        """Return the stage's latest run ID for use as a downstream input, or raise if it has not finished."""
        last_run = self._read(stage)
        if last_run is None or not last_run["finished"]:
            raise MissingOutputError(
                f"the stage {stage!r} has not finished in {self._folder}"
            )
        return last_run["run_id"]

    def _read(self, stage: str) -> dict[str, Any] | None:
        return files.read_json(
            self._spark, files.join_path(self._folder, f"{stage}.json")
        )

    def _write(self, stage: str, record: dict[str, Any]) -> None:
        files.write_json(
            self._spark, files.join_path(self._folder, f"{stage}.json"), record
        )
