"""Applicant scores received from an external model, and the credit decisions derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.operators import submission
from riskloom.operators.policy import Thresholds, apply_policy
from riskloom.operators.quality import first_decisions, with_cold_start_flag
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.extract import Extract, read_score_log
from riskloom.sources.schemas import APPLICATIONS, CONTRACTS, RECEIVED_SCORES


class ReceivedScores:
    """A batch of received scores and its corresponding extract. Tables are built on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.extract = Extract(spark, data_dir, settings.files)
        self.settings = settings

    @cached_property
    def rows(self) -> DataFrame:
        """The raw scores, including nulls, duplicates and IDs with no matching application."""
        return self.extract.stored(RECEIVED_SCORES).select("id_cliente", "p")

    @cached_property
    def applications(self) -> DataFrame:
        return self.extract.typed(APPLICATIONS)

    @cached_property
    def screened(self) -> DataFrame:
        return submission.validate_scores(self.rows, self.applications)

    @cached_property
    def accepted(self) -> DataFrame:
        return submission.accepted(self.screened)

    @cached_property
    def track_record(self) -> DataFrame:
        """The score log filtered to the model that produced the received scores."""
        score_log = read_score_log(
            self.extract.spark, self.extract.data_dir, self.settings
        )
        return score_log.where(f"model = {literal(self.settings.policy.model)}")

    @cached_property
    def thresholds(self) -> Thresholds:
        return Thresholds.from_validation(self.track_record, self.settings.policy)

    @cached_property
    def first_decisions(self) -> DataFrame:
        return first_decisions(self.extract.typed(CONTRACTS), self.settings.cleaning)

    def applicants(self) -> DataFrame:
        """Return the applicants that have an accepted score, with the columns the credit policy requires."""
        requests = self.applications.select(
            "id_cliente", "data_solicitacao", "valor_credito"
        )
        return with_cold_start_flag(
            requests.join(self.accepted, "id_cliente"), self.first_decisions
        )

    def decisions(self) -> DataFrame:
        """Apply the credit policy to ``applicants``."""
        return apply_policy(self.applicants(), self.thresholds)
