"""Stage a load's deliveries in shared files while keeping each delivery individually replaceable.

With one file per delivery, a load of small archives would be dominated by creating, listing and opening files. Each
load is therefore staged as one *bundle* per output. Alongside the CSV files are a Parquet copy of the rows, which
records each row's source delivery, and versioned *claims*. A delivery's latest claim identifies the bundle that owns it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from spokeline.execution import PARQUET_CODEC, materialize, run_concurrently
from spokeline.operators.grouping import aggregate
from spokeline.schemas import LONG, StagingSpec, build_schema
from spokeline.storage.staging import DELIVERY
from spokeline.storage.store import Store, compute_load_id


class DeliveryBundles:
    """Manages the bundles of a staged dataset that is partitioned by delivery (``by_delivery``)."""

    def __init__(self, store: Store, spec: StagingSpec):
        self.spark = store.spark
        self._staged = store.staged(spec)
        self._copies = store.root / "bundles" / spec.name / "rows"
        self._claims = store.root / "bundles" / spec.name / "claims"

    def write(self, df: DataFrame, deliveries_df: DataFrame) -> None:
        """Stage ``df``, replacing all staged rows for ``deliveries_df``, which is keyed by output and delivery ID.

        A delivery is removed from earlier bundles before this bundle claims it, and is staged only after the claim.
        An interrupted write therefore never leaves duplicates, and rerunning the load completes it.
        """
        origin = struct(*deliveries_df.columns).alias("origin")
        origins_df = materialize(deliveries_df.distinct().select(origin))
        bundle_id = compute_load_id(origins_df, "origin")
        df = df.select(
            *self._staged.spec.schema.names, origin, lit(bundle_id).alias(DELIVERY)
        )
        claims_df = origins_df.withColumn(DELIVERY, lit(bundle_id))

        df.write.parquet(
            (self._copies / bundle_id).path, mode="overwrite", compression=PARQUET_CODEC
        )
        if last_claim := max(
            map(int, self._claims.partition_values("claim")), default=0
        ):
            self._release(claims_df, bundle_id)
        claims_df.write.parquet((self._claims / f"claim={last_claim + 1}").path)
        self._stage(df, claims_df)

    def _release(self, claims_df: DataFrame, bundle_id: str) -> None:
        """Rewrite every other bundle that owns deliveries claimed by ``bundle_id``, dropping those deliveries."""
        history_df = self.spark.read.schema(
            build_schema(claims_df.schema, claim=LONG)
        ).parquet(self._claims.path)
        owners_df = aggregate(
            history_df, ["origin"], f"max_by({DELIVERY}, claim) AS {DELIVERY}"
        ).filter(col(DELIVERY) != bundle_id)
        released_df, retained_df = (
            owners_df.join(claims_df.select("origin"), "origin", how)
            for how in ("left_semi", "left_anti")
        )
        if copy_paths := [
            (self._copies / bundle).path
            for (bundle,) in released_df.select(DELIVERY).distinct().collect()
        ]:
            df = self.spark.read.schema(
                build_schema(self._staged.spec.schema, claims_df.schema)
            ).parquet(*copy_paths)
            self._stage(
                df.join(retained_df, ["origin", DELIVERY], "left_semi"), released_df
            )

    def _stage(self, df: DataFrame, replaced_df: DataFrame) -> None:
        """Write ``df`` and clear any partitions in ``replaced_df`` that receive no rows."""
        partition_columns = [
            *(f"origin.{name}" for name in self._staged.spec.split_by),
            DELIVERY,
        ]
        empty_partitions_df = replaced_df.select(partition_columns).subtract(
            df.select(partition_columns).distinct()
        )
        staged_df = df.select(*self._staged.spec.schema.names, *partition_columns)
        _, all_have_rows = run_concurrently(
            self.spark,
            lambda: self._staged.write(staged_df),
            empty_partitions_df.isEmpty,
        )
        if not all_have_rows:
            self._staged.clear(empty_partitions_df)
