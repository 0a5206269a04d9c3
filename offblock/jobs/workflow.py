"""Resumable workflow for data preparation, model selection and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.prepare import prepare
from offblock.jobs.score import score_reports
from offblock.jobs.train import train
from offblock.models.families import FAMILIES, Family
from offblock.plans.stages import StageLog
from offblock.sources import files
from offblock.sources.results import read_metrics, write_metrics

STAGES = ("prepare", "train", "score")


@dataclass(frozen=True)
class Workflow:
    """Orchestrate the three ``STAGES`` using a shared ``output`` directory.

    Stages exchange data only through the artifacts they write there: ``training_table``, then ``model`` and
    ``training_log``, then ``scores`` and ``summary``. They can therefore run in separate Spark applications.
    """

    spark: SparkSession
    flights_path: str
    planes_path: str
    reports_path: str
    output: str
    families: Sequence[Family] = FAMILIES
    tune: bool = False

    def run(self, stage: str | None = None) -> None:
        """Run ``stage`` if given, otherwise every stage that has not completed for its current inputs.

        A stage's inputs include the upstream run id, so rerunning a stage invalidates the next one.
        """
        if stage is not None and stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        log = StageLog(self.spark, self.path("stages"))
        for name, run_stage in zip(STAGES, (self._prepare, self._train, self._score)):
            if stage in (None, name):
                run_stage(log, force=stage is not None or not self._has_output(name))

    def metrics(self) -> DataFrame:
        """Return per-dataset error metrics for the latest scoring run. ``scores`` may also hold older datasets."""
        StageLog(self.spark, self.path("stages")).finished_run("score")
        return read_metrics(self.spark, self.path("summary"))

    def path(self, name: str) -> str:
        return files.join_path(self.output, name)

    def _prepare(self, log: StageLog, force: bool) -> None:
        def execute(run_id: str) -> None:
            prepare(
                self.spark,
                self.flights_path,
                self.planes_path,
                self.path("training_table"),
            )

        log.run(
            "prepare",
            self._fingerprints(self.flights_path, self.planes_path),
            execute,
            force,
        )

    def _train(self, log: StageLog, force: bool) -> None:
        def execute(run_id: str) -> None:
            paths = map(self.path, ("training_table", "model", "training_log"))
            train(
                self.spark,
                *paths,
                families=self.families,
                tune=self.tune,
                run_id=run_id,
            )

        log.run(
            "train",
            [log.finished_run("prepare"), self.tune, *map(repr, self.families)],
            execute,
            force,
        )

    def _score(self, log: StageLog, force: bool) -> None:
        def execute(run_id: str) -> None:
            paths = (
                self.path("model"),
                self.reports_path,
                self.planes_path,
                self.path("scores"),
            )
            write_metrics(
                score_reports(self.spark, *paths).metrics, self.path("summary")
            )

        inputs = [
            log.finished_run("train"),
            *self._fingerprints(self.reports_path, self.planes_path),
        ]
        log.run("score", inputs, execute, force)

    def _has_output(self, stage: str) -> bool:
        if stage == "score":
            return all(
                files.exists(self.spark, self.path(name))
                for name in ("scores", "summary")
            )
        output_path = self.path("training_table" if stage == "prepare" else "model")
        return files.find_latest_version(self.spark, output_path) is not None

    def _fingerprints(self, *paths: str) -> list[list[str]]:
        return [files.fingerprint(self.spark, path) for path in paths]
