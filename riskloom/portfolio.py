"""A source extract and its derived tables, each built on first access and then reused."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.assembly import (
    REQUEST_COLUMNS,
    applications_to_requests,
    assemble_features,
)
from riskloom.features.catalog import FULL, FeatureSet
from riskloom.features.contract_history import (
    MODES,
    build_contract_modes_history,
    build_contract_totals_history,
)
from riskloom.features.history import FeatureHistory, with_history_features
from riskloom.features.history_store import HistoryStore
from riskloom.features.payment_history import (
    build_payments_due_history,
    build_prior_contract_payments_history,
)
from riskloom.functions.sql import is_in
from riskloom.operators import cleaning
from riskloom.operators.cohorts import build_ledger_with_funnel
from riskloom.operators.labels import (
    PRIMARY_LABEL,
    SECONDARY_LABEL,
    build_labels,
    eligibility_predicate,
    first_payment_rule,
)
from riskloom.operators.slices import (
    repartition_by_keys,
    find_skewed_keys,
    estimate_num_partitions,
)
from riskloom.operators.splits import ALL_SPLITS, MODEL_SPLITS, with_split
from riskloom.operators.tables import Lookup, union_all
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, FirstPaymentLabel, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.extract import Extract
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICATIONS, CONTRACTS, CUSTOMERS, INSTALLMENTS
from riskloom.sources.stages import compute_fingerprint, load_or_build_stage

# Split value that marks open applications when they are unioned with past requests.
OPEN = "open"

# Columns that precede the features in the training and scoring tables.
TRAINING_LEADING_COLUMNS = (
    "id_contrato",
    "id_cliente",
    "ref_date",
    PRIMARY_LABEL,
    SECONDARY_LABEL,
    "split",
)
SCORING_LEADING_COLUMNS = ("id_cliente", "ref_date")

# Each contract produces one request row, one totals event and at most one event per mode feature.
TIMELINE_ROWS_PER_CONTRACT = 2 + len(MODES)


class Portfolio:
    """A lender's customers, applications, contracts and installments under one set of settings."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.extract = Extract(spark, data_dir, settings.files)
        self.settings = settings

    def with_first_payment_label(self, label: FirstPaymentLabel) -> Self:
        """Return a portfolio with a different primary label that reuses this extract and checkpointed ledger."""
        portfolio = type(self)(
            self.extract.spark,
            self.extract.data_dir,
            replace(self.settings, first_payment=label),
        )
        portfolio.extract, portfolio.ledger, portfolio.stored_ledger = (
            self.extract,
            self.stored_ledger,
            self.stored_ledger,
        )
        return portfolio

    @cached_property
    def customers(self) -> DataFrame:
        return self.extract.typed(CUSTOMERS)

    @cached_property
    def applications(self) -> DataFrame:
        return self.extract.typed(APPLICATIONS)

    @cached_property
    def contracts(self) -> DataFrame:
        """The cleaned contract history."""
        return cleaning.clean_contracts(
            self.extract.typed(CONTRACTS), self.settings.cleaning
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The latest installment records joined to their contracts, kept lazy to allow predicate pushdown."""
        installments = self.extract.typed(INSTALLMENTS)
        return cleaning.ledger(
            installments,
            self.contracts,
            find_skewed_keys(installments, "id_contrato"),
            estimate_num_partitions(installments),
        )

    @cached_property
    def stored_ledger(self) -> DataFrame:
        """The checkpointed ledger, for jobs that read it more than once."""
        return checkpoint(self.ledger)

    def store_counted_ledger(self) -> list[dict[str, Any]]:
        """Materialize the ledger for reuse and return the ``cohorts.compute_funnel`` steps counted in the same pass."""
        spark = self.extract.spark
        installments = self.extract.typed(INSTALLMENTS)
        skewed_contract_ids, _ = run_concurrently(
            spark,
            lambda: find_skewed_keys(installments, "id_contrato"),
            lambda: self.large_payers,
        )
        self.ledger, funnel_steps = build_ledger_with_funnel(
            installments,
            self.extract.typed(CONTRACTS),
            skewed_contract_ids,
            self.settings,
        )
        self.stored_ledger = self.ledger
        return funnel_steps

    @cached_property
    def history_fingerprint(self) -> str:
        """A fingerprint of the customer, contract and installment files and the feature settings."""
        paths = map(self.extract.path, (CUSTOMERS, CONTRACTS, INSTALLMENTS))
        return compute_fingerprint(
            self.extract.spark,
            paths,
            FULL,
            self.settings.cleaning,
            self.settings.mask_later_payments,
        )

    @cached_property
    def large_borrowers(self) -> frozenset[int]:
        """Skewed customer IDs whose contract timeline is too large for a single task."""
        return find_skewed_keys(
            self.contracts, "id_cliente", TIMELINE_ROWS_PER_CONTRACT
        )

    @cached_property
    def large_payers(self) -> frozenset[int]:
        """Skewed customer IDs whose timeline of requests and installments is too large for a single task."""
        return self.large_borrowers | find_skewed_keys(
            self.extract.typed(INSTALLMENTS), "id_cliente"
        )

    @cached_property
    def timeline_tasks(self) -> int | None:
        """The partition count for customer timelines, sized so that per-task memory does not grow with the extract."""
        contracts, installments = map(self.extract.stored, (CONTRACTS, INSTALLMENTS))
        return estimate_num_partitions(
            contracts, TIMELINE_ROWS_PER_CONTRACT, more_rows=installments.count()
        )

    @cached_property
    def contract_tasks(self) -> int | None:
        """The partition count for a sort-merge join with one row per contract on each side."""
        return estimate_num_partitions(self.extract.stored(CONTRACTS), rows_each=2)

    def past_requests(self, splits: Sequence[str] = ALL_SPLITS) -> DataFrame:
        """Return the requests for contracts in the given splits that are eligible and mature enough to label."""
        cohort = self.settings.cohort
        maturity_predicate = first_payment_rule(
            self.settings.first_payment, cohort
        ).mature
        return (
            with_split(
                cleaning.with_gap_days(self.contracts),
                "data_decisao",
                self.settings.splits,
            )
            .where(
                f"{eligibility_predicate(cohort)} AND {maturity_predicate} AND {is_in('split', splits)}"
            )
            .selectExpr(
                "id_contrato",
                "id_cliente",
                "data_decisao AS ref_date",
                "split",
                *REQUEST_COLUMNS,
            )
        )

    @cached_property
    def open_requests(self) -> DataFrame:
        """The applications awaiting a decision."""
        return applications_to_requests(self.applications)

    def training_applications(self) -> DataFrame:
        """Return the labelled contracts with their split and original request columns."""
        labelled = self.past_requests().join(
            self._labels(self.ledger).drop("id_cliente", "ref_date"), "id_contrato"
        )
        return labelled.select(
            *TRAINING_LEADING_COLUMNS, *REQUEST_COLUMNS
        ).withColumnRenamed("ref_date", "data_decisao")

    def training_features(
        self, splits: Sequence[str] = ALL_SPLITS, features: FeatureSet = FULL
    ) -> DataFrame:
        """Return labels, split and features as of the decision date for the labelled contracts in ``splits``.

        When the long train split is excluded, most customers have no request, so timelines are built only for
        those who do.
        """

        def get_requesting_customers() -> DataFrame | None:
            customer_ids = self.past_requests(splits).select("id_cliente").distinct()
            return None if "train" in splits else Lookup.of(customer_ids).for_join

        histories, requesting_customers = run_concurrently(
            self.extract.spark,
            lambda: self.histories(features),
            get_requesting_customers,
        )
        requests = self._labelled(splits, features)
        enriched_requests = with_history_features(
            requests,
            *histories,
            register=self.customers,
            asking=requesting_customers,
            tasks=self.timeline_tasks,
        )
        return assemble_features(enriched_requests, TRAINING_LEADING_COLUMNS, features)

    def scoring_features(self) -> DataFrame:
        """Compute features for every open application as of its request time."""
        return self.request_features(self.open_requests, SCORING_LEADING_COLUMNS)

    def request_features(
        self,
        requests: DataFrame,
        leading_columns: Sequence[str],
        features: FeatureSet = FULL,
    ) -> DataFrame:
        """Return ``leading_columns`` and features for ``requests``. For many small batches, use a ``HistoryStore``."""
        enriched_requests = with_history_features(
            requests,
            *self.histories(features),
            register=self.customers,
            tasks=self.timeline_tasks,
        )
        return assemble_features(enriched_requests, leading_columns, features)

    def history_store(self, outputs: Outputs) -> HistoryStore:
        """Load the running totals from ``outputs``, recomputing them only if ``history_fingerprint`` has changed."""
        return load_or_build_stage(
            outputs,
            self.history_fingerprint,
            lambda _: HistoryStore.write(self.histories(), self.customers, outputs),
            HistoryStore.load,
        )

    @cached_property
    def modelling_table(self) -> DataFrame:
        """The checkpointed training features for the train, val and test splits."""
        return checkpoint(self.training_features(MODEL_SPLITS))

    def all_features(
        self, splits: Sequence[str] = MODEL_SPLITS, features: FeatureSet = FULL
    ) -> DataFrame:
        """Compute features for labelled contracts and open applications in a single pass over the histories."""
        applications = self.open_requests.selectExpr("*", f"'{OPEN}' AS split")
        requests = union_all([self._labelled(splits, features), applications])
        return self.request_features(requests, TRAINING_LEADING_COLUMNS, features)

    def training_and_scoring_features(
        self, splits: Sequence[str] = MODEL_SPLITS, features: FeatureSet = FULL
    ) -> tuple[DataFrame, DataFrame]:
        """Return the training and scoring feature tables, backed by a shared checkpoint."""
        return split_training_and_scoring(
            checkpoint(self.all_features(splits, features))
        )

    @cached_property
    def payment_ledger(self) -> DataFrame:
        """The ledger, checkpointed only if there are skewed customers, whose timelines need a separate pass."""
        _, skewed_customer_ids = run_concurrently(
            self.extract.spark, lambda: self.ledger, lambda: self.large_payers
        )
        return self.stored_ledger if skewed_customer_ids else self.ledger

    def histories(self, features: FeatureSet = FULL) -> list[FeatureHistory]:
        """Build the histories required by a feature set, ordered from most events to fewest."""

        def build_payment_history() -> FeatureHistory:
            if features.exploratory:
                return build_prior_contract_payments_history(
                    self.payment_ledger, self.large_borrowers
                )
            return build_payments_due_history(
                self.payment_ledger,
                self.large_payers,
                self.settings.mask_later_payments,
            )

        # Resolve these cached properties up front so the concurrent builders don't each compute them.
        spark = self.extract.spark
        skewed_customer_ids, num_partitions, _ = run_concurrently(
            spark,
            lambda: self.large_borrowers,
            lambda: self.timeline_tasks,
            lambda: self.ledger,
        )
        builders = [
            (features.numeric, build_payment_history),
            (
                MODES.keys() & features.categorical,
                lambda: build_contract_modes_history(
                    self.contracts, skewed_customer_ids, num_partitions
                ),
            ),
            (
                features.numeric,
                lambda: build_contract_totals_history(
                    self.contracts, skewed_customer_ids
                ),
            ),
        ]
        return run_concurrently(
            spark, *(builder for required, builder in builders if required)
        )

    def _labelled(self, splits: Sequence[str], features: FeatureSet) -> DataFrame:
        """Join past requests to their labels. The join keys let a customer filter be pushed down to both sides."""
        join_inputs = self.past_requests(splits), self._labels(
            self.payment_ledger if features.numeric else self.ledger
        )
        join_keys = ["id_contrato", "id_cliente", "ref_date"]
        num_partitions = self.contract_tasks
        requests, labels = (
            (
                repartition_by_keys(df, num_partitions, *join_keys)
                if num_partitions
                else df
            )
            for df in join_inputs
        )
        return requests.join(labels, join_keys)

    def _labels(self, ledger: DataFrame) -> DataFrame:
        return (
            build_labels(ledger, self.settings)
            .withColumnRenamed("data_decisao", "ref_date")
            .hint("merge")
        )


def split_training_and_scoring(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the materialized result of ``Portfolio.all_features`` into training and scoring tables."""
    scoring_df = df.where(f"split = '{OPEN}'").select(
        *SCORING_LEADING_COLUMNS, *df.drop(*TRAINING_LEADING_COLUMNS).columns
    )
    return df.where(f"split <> '{OPEN}'"), scoring_df
