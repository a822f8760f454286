"""Precomputed running aggregates per customer, for serving small request batches without scanning event history.

Each row of ``states`` is a snapshot of one track's aggregates, valid from ``ref_date`` (exclusive) to ``until``
(inclusive). States and the customer registry are hash-partitioned by customer, so a batch of requests reads only
its customers' buckets. Within a bucket, states are sorted by the year of ``until`` and then by customer. This lets
Parquet statistics skip expired snapshots, leaving about one row per applicant and track to shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.features.assembly import assemble_features
from riskloom.features.catalog import FULL
from riskloom.features.history import FeatureHistory, with_history_features
from riskloom.functions.sql import literal, named, is_in, with_columns
from riskloom.operators.as_of import IS_EVENT, Track
from riskloom.operators.running import (
    lead_value,
    in_set_predicate,
    with_window_aggregates,
    running_max,
)
from riskloom.operators.slices import get_skew_threshold
from riskloom.operators.tables import Lookup, union_all
from riskloom.session import run_concurrently
from riskloom.sources.outputs import Outputs

_METADATA_FILE = "store.json"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


@dataclass(frozen=True)
class HistoryStore:
    """Stored snapshots and customer registry, with SQL to extract aggregates (``folds``) and derive ``features``."""

    states: DataFrame
    register: DataFrame
    buckets: int
    large: Collection[int]
    folds: Mapping[str, str]
    features: Mapping[str, str]

    @classmethod
    def write(
        cls,
        histories: Sequence[FeatureHistory],
        registry: DataFrame,
        folder: Outputs,
        buckets: int | None = None,
    ) -> Self:
        """Aggregate all histories once and write them to ``buckets`` buckets, by default one per shuffle partition."""
        buckets = buckets or int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
        skewed_keys = sorted(
            {
                customer_id
                for history in histories
                for customer_id in history.large or ()
            }
        )
        track_specs = [
            (track, history.large)
            for history in histories
            for track in history.in_plain_folds(["id_cliente"], "ref_date")
        ]
        states = run_concurrently(
            folder.spark,
            *(
                partial(_build_state_snapshots, f"state_{index}", *spec)
                for index, spec in enumerate(track_specs)
            ),
        )

        def write_table(name: str, df: DataFrame, *sort_exprs: str) -> dict:
            bucketed_df = df.selectExpr("*", f"{_bucket_expr(buckets)} AS bucket")
            sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *map(F.expr, sort_exprs)
            )
            writer = sorted_df.write.option(
                "partitionOverwriteMode", "static"
            ).partitionBy("bucket")
            writer.parquet(folder.path(name), mode="overwrite")
            return bucketed_df.schema.jsonValue()

        schemas = run_concurrently(
            folder.spark,
            lambda: write_table(
                "states", union_all(states), "year(until)", "id_cliente", "ref_date"
            ),
            lambda: write_table("register", registry, "id_cliente"),
        )
        aggregate_exprs = {
            name: f"coalesce(latest_state_{index}.{name}, {agg.empty})"
            for index, (track, _) in enumerate(track_specs)
            for name, agg in track.folds.items()
        }
        features = {
            name: expr
            for history in histories
            for name, expr in history.features.items()
        }
        metadata = {
            "schemas": schemas,
            "buckets": buckets,
            "large": skewed_keys,
            "folds": aggregate_exprs,
            "features": features,
        }
        folder.write_document(_METADATA_FILE, metadata)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Outputs) -> Self:
        metadata = folder.read_document(_METADATA_FILE)
        tables = [
            folder.spark.read.schema(StructType.fromJson(schema)).parquet(
                folder.path(name)
            )
            for name, schema in zip(
                ("states", "register"), metadata.pop("schemas"), strict=True
            )
        ]
        return cls(*tables, **metadata)

    def request_features(
        self, requests: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the same features as ``Portfolio.request_features`` from the store. Reads ``requests`` twice."""
        request_aggregates = {
            "earliest": "min(ref_date)",
            "latest": "max(ref_date)",
            "n_requests": "count(*)",
        }
        has_state_skew = (
            f"{in_set_predicate('id_cliente', self.large)} AND earliest < latest"
        )
        customer_lookup = Lookup.of(
            requests.groupBy("id_cliente").agg(*named(request_aggregates)),
            buckets=f"collect_set({_bucket_expr(self.buckets)})",
            large=f"collect_list(if({has_state_skew} OR n_requests >= {get_skew_threshold(requests)}, id_cliente, NULL))",
            lowest="min(id_cliente)",
            highest="max(id_cliente)",
            since="string(min(earliest))",
            through="string(max(latest))",
        )
        batch_stats = customer_lookup.found
        id_range_filter = f"id_cliente BETWEEN {literal(batch_stats['lowest'])} AND {literal(batch_stats['highest'])}"
        pruning_filter = (
            f"{is_in('bucket', sorted(batch_stats['buckets']))} AND {id_range_filter}"
        )
        min_ref_date, max_ref_date = (
            f"cast({literal(batch_stats[bound])} AS timestamp_ntz)"
            for bound in ("since", "through")
        )

        join_condition = F.expr(
            "id_cliente = asker AND until >= earliest AND ref_date < latest"
        )
        states = self.states.where(
            f"{pruning_filter} AND until >= {min_ref_date} AND ref_date < {max_ref_date}"
        )
        states = states.join(
            customer_lookup.for_join.withColumnRenamed("id_cliente", "asker"),
            join_condition,
            "left_semi",
        )
        latest_states = {
            f"latest_{name}": running_max(name)
            for name in states.columns
            if name.startswith("state_")
        }
        history = FeatureHistory(
            states.drop("until", "bucket"),
            latest_states,
            self.folds,
            list(batch_stats["large"]),
        )
        joined_df = with_history_features(
            requests,
            history,
            register=self.register.where(pruning_filter).drop("bucket"),
        )
        return assemble_features(
            with_columns(joined_df, self.features), passthrough_cols, FULL
        )


def _bucket_expr(buckets: int) -> str:
    return f"int(pmod(xxhash64(bigint(id_cliente)), {buckets}))"


def _build_state_snapshots(
    name: str, track: Track, large: Collection[int] | None
) -> DataFrame:
    """Snapshot a track's running aggregates per customer and event timestamp, as a struct that sorts by timestamp."""
    per_timestamp_df = (
        track.events.where("ref_date IS NOT NULL")
        .withColumn(IS_EVENT, F.lit(True))
        .groupBy("id_cliente", "ref_date")
        .agg(*named({column: agg.aggregate for column, agg in track.folds.items()}))
    )
    aggregates = {
        f"{column}_so_far": replace(agg, value=column)
        for column, agg in track.folds.items()
    }
    cumulative_df = with_window_aggregates(
        per_timestamp_df,
        ["id_cliente"],
        ["ref_date"],
        {**aggregates, "next": lead_value("ref_date")},
        large,
    )
    fields = ", ".join(f"{column}_so_far AS {column}" for column in track.folds)
    state_expr = f"struct(ref_date AS since, {fields}) AS {name}"
    return cumulative_df.selectExpr(
        "id_cliente",
        "ref_date",
        f"coalesce(next, {_MAX_TIMESTAMP}) AS until",
        state_expr,
    )
