"""End-to-end pipeline entry point that resumes from the last completed stage."""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.operators.features import MODEL_FEATURES
from jobtriage.operators.joins import Cohort
from jobtriage.operators.labels import DEFAULT_NOISE_RATE
from jobtriage.plans.delivery import (
    FINAL_OUTPUT,
    RECOMMENDATION_COLUMNS,
    write_deliverables,
)
from jobtriage.plans.extraction import (
    extracted_sources,
    write_current_tables,
    write_labels,
)
from jobtriage.plans.features import FEATURES, write_correlations, write_features
from jobtriage.plans.inputs import validate_sources, core_tables
from jobtriage.plans.modelling import SCORED_JOBS, write_model
from jobtriage.plans.profiling import profile_job_book
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, DEFAULT_SEED, Policy
from jobtriage.sources import files
from jobtriage.sources.catalog import Source, Sources
from jobtriage.sources.schemas import RULE_LABELS
from jobtriage.sources.storage import Folder, Output

log = logging.getLogger(__name__)

# Maps each stage to its upstream dependency, in execution order.
STAGES = {
    "extract": None,
    "profile": "extract",
    "features": "extract",
    "model": "features",
    "deliver": "model",
}


@dataclass(frozen=True)
class TriageRun:
    """A configured pipeline run that tracks completed stages with marker files in `_stages/`.

    Each marker holds the upstream token (the settings digest for the first stage) followed by the
    stage's own token. A stage therefore counts as complete only if the settings and source files are
    unchanged and no upstream stage has been rerun.
    """

    sources: Sources
    output: Output
    as_of: date = DEFAULT_AS_OF
    policy: Policy = DEFAULT_POLICY
    noise_rate: float = DEFAULT_NOISE_RATE
    seed: int = DEFAULT_SEED
    cohort: Cohort | None = None
    features: tuple[str, ...] = MODEL_FEATURES

    def run(self, resume: bool = True) -> list[str]:
        """Run all stages, skipping completed ones if `resume` is set, and return those executed."""
        executed_stages = []
        for stage in STAGES:
            if resume and self._token(stage):
                log.info("stage %s is finished and is reused", stage)
            else:
                self.run_stage(stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run a single stage. Its upstream stage must be complete."""
        if stage == "extract":
            validate_sources(self.sources.spark, self.sources)
        upstream_token = self._basis(stage)
        if upstream_token is None:
            raise RuntimeError(
                f"stage {stage} needs stage {STAGES[stage]} with the same settings"
            )
        log.info("stage %s starts", stage)
        self._record(stage, "")
        getattr(self, f"_{stage}")()
        self._record(stage, f"{upstream_token} {uuid.uuid4().hex}")

    def result(self) -> DataFrame:
        """Return each job's label before and after noise, its score and its recommended action."""
        labels = self.output.read(RULE_LABELS).selectExpr(*JOB_KEY, "rule_category")
        return (
            self.output.read(FINAL_OUTPUT)
            .join(labels, list(JOB_KEY))
            .selectExpr(
                *JOB_KEY,
                "rule_category",
                "v1_category",
                *RECOMMENDATION_COLUMNS,
                "money_at_risk",
            )
        )

    def _extract(self) -> None:
        write_current_tables(self.sources, self.output, self.cohort)
        write_labels(self.output, self.as_of, self.policy, self.noise_rate, self.seed)

    def _profile(self) -> None:
        extracted = extracted_sources(self.output)
        profile_job_book(
            self.output.spark, extracted, self.output.folder, self.as_of, self.policy
        )

    def _features(self) -> None:
        spark = self.output.spark
        extracted = extracted_sources(self.output)
        write_features(
            spark, extracted, self.output, self.as_of, self.policy, self.features
        )
        write_correlations(self.output)

    def _model(self) -> None:
        write_model(self.output, self.seed)

    def _deliver(self) -> None:
        write_deliverables(
            self.output.read(SCORED_JOBS), self.output.read(FEATURES), self.output
        )

    def _basis(self, stage: str) -> str | None:
        upstream_stage = STAGES[stage]
        return (
            self._settings_digest
            if upstream_stage is None
            else self._token(upstream_stage)
        )

    def _token(self, stage: str) -> str | None:
        """Return the stage's completion token, or None if the stage is incomplete or stale."""
        marker = files.read_text(self.output.spark, self._record_path(stage)) or ""
        upstream_token, _, token = marker.partition(" ")
        return token if token and upstream_token == self._basis(stage) else None

    def _record(self, stage: str, text: str) -> None:
        files.write_text(self.output.spark, self._record_path(stage), text)

    def _record_path(self, stage: str) -> str:
        return f"{self.output.folder}/_stages/{stage}"

    @cached_property
    def _settings_digest(self) -> str:
        source_fingerprint = self.sources.fingerprint(core_tables(self.sources))
        if isinstance(self.cohort, DataFrame):
            accounts = self.cohort.select("account_id").distinct()
            cohort_fingerprint = tuple(
                accounts.selectExpr("count(*)", "bit_xor(xxhash64(account_id))").first()
            )
        else:
            cohort_fingerprint = (
                None if self.cohort is None else sorted(set(self.cohort))
            )
        settings = (self.as_of, self.policy, self.noise_rate, self.seed, self.features)
        return hashlib.sha256(
            repr((source_fingerprint, cohort_fingerprint, settings)).encode()
        ).hexdigest()


def triage_end_to_end(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    noise_rate: float = DEFAULT_NOISE_RATE,
    seed: int = DEFAULT_SEED,
    cohort: Cohort | None = None,
    resume: bool = True,
) -> DataFrame:
    """Extract the raw sources, apply rule labels, train a model and return one action per job.

    A rerun with the same output, settings and source files skips completed stages. Pass
    `resume=False` if a catalog table can change without its underlying files changing.
    """
    sources = Sources.of(spark, source)
    folder = Output(spark, output)
    pipeline = TriageRun(sources, folder, as_of, policy, noise_rate, seed, cohort)
    pipeline.run(resume)
    return pipeline.result()
