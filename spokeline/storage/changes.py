"""Change log of the batches written to a table since its last compaction, stored as a separate catalog table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.execution import PARQUET_CODEC
from spokeline.files import Location
from spokeline.operators.key_filter import KeyFilter

APPEND_RULE = "append"


def build_merge_rule(version_columns: Sequence[str]) -> str:
    """Build a merge rule that keeps the row with the highest ``version_columns``, breaking ties by latest batch."""
    return "-".join([*version_columns, "batch_id"])


class ChangeLog:
    """Pending changes, one partition per batch, all under one ``rule``. ``removed`` rows are key-only tombstones."""

    def __init__(
        self,
        folder: Location,
        name: str,
        column_types: dict[str, str],
        key: Sequence[str],
    ):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self._column_types = column_types
        self._key = key
        self._is_declared = False

    def rule(self) -> str | None:
        """Return the merge rule of the pending batches, or ``None`` if there are no pending batches."""
        return next(iter(self.folder.partition_values("rule")), None)

    def batches(self) -> list[int]:
        return [
            int(batch_id)
            for batch_id in (self.folder / f"rule={self.rule()}").partition_values(
                "batch_id"
            )
        ]

    def declare(self, again: bool = False) -> None:
        """Register the table in the catalog and sync its partitions with the batches in its folder."""
        if self._is_declared and not again:
            return
        columns_ddl = ", ".join(map(" ".join, self._column_types.items()))
        self.folder.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, removed boolean, rule string, batch_id bigint)"
            f" USING parquet OPTIONS (partitionOverwriteMode 'static', compression '{PARQUET_CODEC}')"
            f" PARTITIONED BY (rule, batch_id) LOCATION {self.folder.path!r}"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self._is_declared = True

    def write(self, df: DataFrame, rule: str, batch_id: int) -> None:
        """Write a batch, overwriting any existing batch with the same ID."""
        partition_spec = f"PARTITION (rule = '{rule}', batch_id = {batch_id})"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT * FROM {{rows}}",
            rows=df,
        )
        self.spark.catalog.refreshTable(self.name)

    def clear(self) -> None:
        if self.rule():
            self.declare()
            null_columns = ", ".join(["NULL"] * (len(self._column_types) + 3))
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} SELECT {null_columns} LIMIT 0"
            )

    def rows_sql(self, rule: str) -> str:
        # The partition filter gives Spark an accurate size estimate, so it can broadcast small change sets.
        return f"(SELECT * FROM {self.name} WHERE rule = '{rule}')"

    def key_filter(self, rule: str) -> KeyFilter:
        return KeyFilter.of(self.spark.sql(self.rows_sql(rule)), self._key)

    def winners(self, matched_df: DataFrame, rule: str) -> DataFrame:
        """Like :meth:`winners_sql`, given the base rows that have pending changes. Only duplicate keys are shuffled."""
        pending_df = self.spark.sql(self.rows_sql(rule)).drop("rule")
        versions_df = matched_df.selectExpr(
            "*", "false AS removed", "-1L AS batch_id"
        ).unionByName(pending_df)
        duplicates_df, unique_df = KeyFilter.of_repeats(versions_df, self._key).split(
            versions_df
        )
        latest_df = self.spark.sql(
            self._latest_sql("{contested}", rule), contested=duplicates_df
        )
        return (
            latest_df.unionByName(unique_df.drop("batch_id"))
            .filter("NOT removed")
            .drop("removed")
        )

    def stored_sql(self, base_table: str, rule: str, join_type: str) -> str:
        """Build SQL for the ``base_table`` rows with (``SEMI`` join) or without (``ANTI`` join) a pending change."""
        columns = ", ".join(self._column_types)
        key = ", ".join(self._key)
        return f"(SELECT {columns} FROM {base_table} {join_type} JOIN {self.rows_sql(rule)} USING ({key}))"

    def folded_sql(self, rule: str) -> str:
        """Build SQL that compacts all pending batches into one equivalent batch."""
        return f"SELECT *, '{rule}' AS rule, 0L AS batch_id FROM {self._latest_sql(self.rows_sql(rule), rule)}"

    def winners_sql(self, base_table: str, rule: str) -> str:
        """Build SQL for the latest row of each changed key, excluding deleted keys."""
        columns = ", ".join(self._column_types)
        versions_sql = f"""(
            SELECT *, false AS removed, -1L AS batch_id FROM {self.stored_sql(base_table, rule, "SEMI")}
            UNION ALL
            SELECT {columns}, removed, batch_id FROM {self.rows_sql(rule)})"""
        return f"(SELECT {columns} FROM {self._latest_sql(versions_sql, rule)} WHERE NOT removed)"

    def applied_sql(
        self, base_table: str, rule: str | None, before_batch: int | None = None
    ) -> str:
        """Build SQL for all rows of ``base_table`` with the pending changes applied."""
        if rule is None:
            return f"SELECT * FROM {base_table}"
        if rule == APPEND_RULE:
            batch_filter = (
                "" if before_batch is None else f"WHERE batch_id < {before_batch}"
            )
            appended_sql = f"SELECT {', '.join(self._column_types)} FROM {self.rows_sql(rule)} {batch_filter}"
            return f"SELECT * FROM {base_table} UNION ALL {appended_sql}"
        return f"{self.stored_sql(base_table, rule, 'ANTI')} UNION ALL SELECT * FROM {self.winners_sql(base_table, rule)}"

    def _latest_sql(self, versions_sql: str, rule: str) -> str:
        columns = [*self._column_types, "removed"]
        key = ", ".join(self._key)
        value_columns = ", ".join(name for name in columns if name not in self._key)
        version_expr = f"max_by(struct({value_columns}), struct({rule.replace('-', ', ')})) AS version"
        latest_sql = f"SELECT {key}, version.* FROM (SELECT {key}, {version_expr} FROM {versions_sql} GROUP BY {key})"
        return f"(SELECT {', '.join(columns)} FROM ({latest_sql}))"
