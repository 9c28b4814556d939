"""Parquet-backed catalog tables with idempotent loads. Each table supports a single writer at a time.

Tables use the merge-on-read pattern for incremental loads: a base table partitioned by month, a change log
table, and a view over both under the table's own name. An upsert or append writes only its own rows. Once the
change log reaches a fraction of the base table's size it is compacted, which rewrites the affected partitions.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when

from spokeline.errors import MissingInputError, SchemaError, UnfinishedMergeError
from spokeline.execution import PARQUET_CODEC, materialize
from spokeline.files import Location
from spokeline.functions.clock import month_label
from spokeline.operators.deliveries import (
    get_latest_per_key,
    deduplicate_strict,
    union_batches,
)
from spokeline.operators.grouping import aggregate
from spokeline.operators.validation import conform_to_schema
from spokeline.schemas import TableSpec
from spokeline.storage.changes import APPEND_RULE, ChangeLog, build_merge_rule
from spokeline.storage.journal import MergeJournal

MONTH_COLUMN = "month_label"

# Compact once the change log exceeds both this size and this fraction of the base table's size.
MAX_WAITING_BYTES = 8 << 20
MAX_WAITING_SHARE = 0.05
# At this many pending batches, upserts are consolidated into one batch and appends are compacted into the base table.
MAX_WAITING_BATCHES = 25

# Placeholder month value for unpartitioned tables.
_SINGLE_PARTITION = "all"


class Table:
    """A table in a :class:`~spokeline.storage.store.Store`. Every write creates the table if it does not exist.

    Pass ``is_balanced`` to skip the rebalance shuffle when a batch is already evenly partitioned.
    """

    def __init__(self, root: Location, database: str, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.base_name = f"{self.name}_base"
        self.folder = root / "tables" / spec.name
        self._declare_database = functools.partial(declare_database, root, database)
        self._is_declared = False
        self._partitions = [MONTH_COLUMN] if spec.partition_time else []
        self._column_types = {
            field.name: field.dataType.simpleString() for field in spec.schema
        }
        self._column_types |= dict.fromkeys(self._partitions, "string")
        changes_folder = root / "tables" / f"{spec.name}_changes"
        # If the key determines the month, adding it to the key lets month filters push down to every scan in the view.
        key = [*spec.key, MONTH_COLUMN] if spec.partition_time in spec.key else spec.key
        self._changes = ChangeLog(
            changes_folder, f"{self.name}_changes", self._column_types, key
        )
        self._journal = MergeJournal(
            root / "pending" / spec.name, root / "tables", self._make_room
        )

    def create(self) -> None:
        """Create the database and table if they do not exist, and recover any interrupted merge."""
        self._declare()
        if self._journal.unfinished():
            self._journal.recover()
            self._show_files()

    def read(
        self,
        months: Sequence[str] | None = None,
        before_batch: int | None = None,
        first_month: str | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by month or to those appended by earlier micro-batches."""
        if self._journal.unfinished():
            raise UnfinishedMergeError(
                f"a merge into {self.name} is unfinished; rerun {self.spec.made_by}"
            )
        if not self.folder.exists():
            raise MissingInputError(f"table {self.folder.path}", self.spec.made_by)
        self._declare()
        rows = self.spark.sql(
            self._changes.applied_sql(
                self.base_name, self._waiting_rule(), before_batch
            )
        )
        if first_month:
            rows = rows.filter(col(MONTH_COLUMN) >= first_month)
        return rows.filter(self._in(months)).drop(MONTH_COLUMN)

    def overwrite(self, rows: DataFrame, is_balanced: bool = False) -> None:
        """Replace all rows."""
        self.create()
        self._overwrite_months(
            self._prepare(rows), self.folder.partition_values(MONTH_COLUMN), is_balanced
        )
        self._changes.clear()

    def replace_months(
        self, rows: DataFrame, months: Sequence[str], is_balanced: bool = False
    ) -> None:
        """Overwrite only the given month partitions. A listed month with no new rows is left empty."""
        self.compact()
        month_error = raise_error(
            concat(
                lit("a row lies outside the months being replaced, in "), MONTH_COLUMN
            )
        )
        rows = self._prepare(rows).withColumn(
            MONTH_COLUMN,
            when(expr(self._in(months)), col(MONTH_COLUMN)).otherwise(month_error),
        )
        self._overwrite_months(rows, months, is_balanced)

    def replace_groups(self, rows: DataFrame, groups: DataFrame) -> None:
        """Delete every stored row that matches a row of ``groups``, such as a location, then insert ``rows``."""
        self.compact()
        rows = self._prepare(rows)
        if not self.folder.has_data():
            self._insert(rows)
            return
        base_df = self.spark.table(self.base_name)
        months = self._months_in(
            base_df.join(groups, groups.columns, "left_semi"), rows
        )
        self._commit(
            base_df.filter(self._in(months))
            .join(groups, groups.columns, "left_anti")
            .unionByName(rows),
            months,
        )

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch. A replay overwrites its own rows, so only earlier batches are compacted."""
        self.create()
        pending_batches = self._changes.batches()
        if batch_id not in pending_batches and (
            len(pending_batches) >= MAX_WAITING_BATCHES or self._needs_compaction()
        ):
            rows = materialize(rows)
            self.compact()
        self._add_changes(
            self._prepare(rows).withColumn("removed", lit(False)), APPEND_RULE, batch_id
        )

    def upsert(
        self,
        rows: DataFrame,
        newer_by: Sequence[str] = (),
        removed: DataFrame | None = None,
        is_unique: bool = False,
        is_balanced: bool = False,
    ) -> None:
        """Merge on the table's key: update all columns for existing keys and insert new keys.

        With ``newer_by``, the row with the greatest values in those columns is kept, whether incoming or stored, so
        batches can arrive out of order. Without it, the incoming row is always kept, conflicting rows for one key
        raise an error, and keys in ``removed`` but not in ``rows`` are deleted. Pass ``is_unique`` to skip the
        deduplication shuffle when the batch is already unique by key. The base table is neither read nor rewritten
        unless compaction is due.
        """
        self.create()
        key = list(self.spec.key)
        rows = conform_to_schema(rows, self.spec)
        if not is_unique:
            rows = (
                get_latest_per_key(rows, key, newer_by)
                if newer_by
                else deduplicate_strict(rows, key)
            )
        rows = self._with_month(rows)
        if not (self.folder.has_data() or self._changes.rule()):
            self._insert(rows, is_balanced)
            return

        changes_df = rows.withColumn("removed", lit(False))
        if removed is not None:
            changes_df = union_batches(
                [changes_df, removed.selectExpr(*key, "true AS removed")]
            )
        self._add_changes(
            changes_df,
            build_merge_rule(newer_by),
            max(self._changes.batches(), default=-1) + 1,
            is_balanced,
        )
        if self._needs_compaction():
            self.compact()
        elif len(self._changes.batches()) >= MAX_WAITING_BATCHES:
            self._fold_changes()

    def compact(self) -> None:
        """Apply pending changes to the base table. Only partitions with changed rows are rewritten, once each."""
        self.create()
        change_log = self._changes
        rule = self._waiting_rule()
        query = self.spark.sql
        if rule == APPEND_RULE:
            self._commit(query(change_log.rows_sql(rule)), replaced_months=[])
        elif (
            rule
            and self.folder.has_data()
            and change_log.folder.size() > MAX_WAITING_BYTES
        ):
            self._merge_many(rule)
        elif rule:
            # Find candidate partitions from the key columns alone, then compare full rows only in those partitions.
            matched_df = query(change_log.stored_sql(self.base_name, rule, "SEMI"))
            candidate_months = self._months_in(
                matched_df, query(change_log.rows_sql(rule))
            )
            base_sql = (
                f"(SELECT * FROM {self.base_name} WHERE {self._in(candidate_months)})"
            )
            before = materialize(query(change_log.stored_sql(base_sql, rule, "SEMI")))
            after = materialize(
                query(change_log.winners_sql("{before}", rule), before=before)
            )
            months = self._months_in(before.exceptAll(after), after.exceptAll(before))
            self._commit(
                query(change_log.stored_sql(base_sql, rule, "ANTI"))
                .union(after)
                .filter(self._in(months)),
                months,
            )

    def _merge_many(self, rule: str) -> None:
        """Compact a change log too large to broadcast. Only base rows that may match a change are shuffled."""
        change_log = self._changes
        query = self.spark.sql
        base_df = self.spark.table(self.base_name)
        key_filter = change_log.key_filter(rule)
        candidates_df = materialize(key_filter.split(base_df)[0])
        before = materialize(
            query(change_log.stored_sql("{rows}", rule, "SEMI"), rows=candidates_df)
        )
        after = materialize(change_log.winners(before, rule))
        months = self._months_that_differ(before, after)
        # Scan each month separately so that no task has to sort files from multiple partitions.
        _, unchanged_df = key_filter.split(
            union_batches(
                [
                    base_df.limit(0),
                    *(base_df.filter(self._in([month])) for month in months),
                ]
            )
        )
        merged_df = query(
            change_log.stored_sql("{rows}", rule, "ANTI"), rows=candidates_df
        ).unionByName(after)
        self._commit(
            unchanged_df.unionByName(merged_df.filter(self._in(months))),
            months,
            is_balanced=True,
        )

    def _months_that_differ(self, before: DataFrame, after: DataFrame) -> list[str]:
        """Return the months whose rows differ. Full rows are compared only for months with matching checksums."""
        checksum = f"bit_xor(xxhash64({', '.join(self._column_types)})) AS checksum"
        old_df, new_df = (
            aggregate(rows, self._partitions, checksum) for rows in (before, after)
        )
        mismatched_months = self._months_in(
            old_df.exceptAll(new_df), new_df.exceptAll(old_df)
        )
        old_df, new_df = (
            rows.filter(f"NOT ({self._in(mismatched_months)})")
            for rows in (before, after)
        )
        return sorted(
            [
                *mismatched_months,
                *self._months_in(old_df.exceptAll(new_df), new_df.exceptAll(old_df)),
            ]
        )

    def _fold_changes(self) -> None:
        consolidated_df = self.spark.sql(self._changes.folded_sql(self._changes.rule()))
        writer = self._arranged(
            consolidated_df, "removed", "rule", "batch_id"
        ).write.partitionBy("rule", "batch_id")
        self._journal.commit(writer, f"{self.spec.name}_changes", replaced_months=[])
        self._show_files()

    def _needs_compaction(self) -> bool:
        pending_bytes = self._changes.folder.size()
        return (
            pending_bytes > MAX_WAITING_BYTES
            and pending_bytes > MAX_WAITING_SHARE * self.folder.size()
        )

    def _waiting_rule(self) -> str | None:
        if rule := self._changes.rule():
            self._changes.declare()
        return rule

    def _add_changes(
        self, rows: DataFrame, rule: str, batch_id: int, is_balanced: bool = False
    ) -> None:
        if self._changes.rule() not in (None, rule):
            rows = materialize(rows)
            self.compact()
        self._changes.declare()
        if self._changes.rule() is None:
            self._declare_view(rule)
        self._changes.write(
            self._arranged(rows, "removed", is_balanced=is_balanced), rule, batch_id
        )

    def _declare(self) -> None:
        """Register the table and its partitions in the catalog, including partitions written by another session."""
        if self._is_declared:
            return
        columns_ddl = ", ".join(map(" ".join, self._column_types.items()))
        partition_clause = (
            f"PARTITIONED BY ({MONTH_COLUMN})" if self._partitions else ""
        )
        location_clause = f"COMMENT {self.folder.path!r} LOCATION {self.folder.path!r}"
        self.folder.make_folder()
        self._declare_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.base_name} ({columns_ddl}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic', compression '{PARQUET_CODEC}') {partition_clause} {location_clause}"
        )
        if self.spark.catalog.getTable(self.base_name).description != self.folder.path:
            raise SchemaError(
                f"{self.name} already exists and does not belong to {self.folder.path}"
            )
        self._show_files()
        self._is_declared = True

    def _show_files(self) -> None:
        """Refresh catalog metadata to pick up files written directly to storage."""
        if self.folder.has_data():
            if self._partitions:
                self.spark.catalog.recoverPartitions(self.base_name)
            self.spark.catalog.refreshTable(self.base_name)
        if rule := self._changes.rule():
            self._changes.declare(again=True)
        self._declare_view(rule)

    def _declare_view(self, rule: str | None) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {self._changes.applied_sql(self.base_name, rule)}"
        )

    def _in(self, months: Sequence[str] | None) -> str:
        """Build a SQL predicate matching rows in ``months``, or all rows if ``months`` is None."""
        if months is None or (months and not self._partitions):
            return "true"
        return (
            f"{MONTH_COLUMN} IN ({', '.join(map(repr, months))})" if months else "false"
        )

    def _months_in(self, *tables: DataFrame) -> list[str]:
        """Return the distinct partition months in ``tables``. Months have low cardinality, so collecting is safe."""
        month_col = col(MONTH_COLUMN) if self._partitions else lit(_SINGLE_PARTITION)
        months_df = (
            union_batches(rows.select(month_col) for rows in tables).dropna().distinct()
        )
        return sorted(month for (month,) in months_df.collect())

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(MONTH_COLUMN, month_label(self.spec.partition_time))
            if self._partitions
            else rows
        )

    def _prepare(self, rows: DataFrame) -> DataFrame:
        return self._with_month(conform_to_schema(rows, self.spec))

    def _arranged(
        self, rows: DataFrame, *extra_columns: str, is_balanced: bool = False
    ) -> DataFrame:
        """Project, rebalance and sort rows for writing. Rebalancing splits a large month across multiple tasks."""
        rows = rows.selectExpr(*self._column_types, *extra_columns)
        if not is_balanced:
            rows = rows.hint("rebalance", *self._partitions)
        # Rows close in time share many values, so sorting improves compression.
        sort_columns = [
            *self._partitions,
            *(self.spec.cluster_by or self.spec.key),
            self.spec.partition_time,
        ]
        return rows.sortWithinPartitions(*dict.fromkeys(filter(None, sort_columns)))

    def _insert(self, rows: DataFrame, is_balanced: bool = False) -> None:
        """Overwrite the partitions present in ``rows``."""
        self._arranged(rows, is_balanced=is_balanced).write.insertInto(
            self.base_name, overwrite=True
        )
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.base_name)

    def _overwrite_months(
        self, rows: DataFrame, months: Sequence[str], is_balanced: bool = False
    ) -> None:
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        existing_months = set(months) & set(self.folder.partition_values(MONTH_COLUMN))
        months_to_truncate = (
            existing_months - set(self._months_in(rows)) if existing_months else set()
        )
        self._insert(rows, is_balanced)
        self._empty(months_to_truncate)

    def _commit(
        self, rows: DataFrame, replaced_months: list[str], is_balanced: bool = False
    ) -> None:
        writer = self._arranged(rows, is_balanced=is_balanced).write.partitionBy(
            self._partitions
        )
        self._journal.commit(writer, self.spec.name, replaced_months)
        self._show_files()

    def _make_room(self, months: list[str]) -> None:
        self._empty(
            set(months)
            & {_SINGLE_PARTITION, *self.folder.partition_values(MONTH_COLUMN)}
        )
        self._changes.clear()

    def _empty(self, months: set[str]) -> None:
        null_columns = ", ".join(["NULL"] * len(self.spec.schema))
        for month in sorted(months):
            partition_clause = (
                f"PARTITION ({MONTH_COLUMN} = {month!r})" if self._partitions else ""
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.base_name} {partition_clause} SELECT {null_columns} LIMIT 0"
            )


def declare_database(root: Location, database: str) -> None:
    root.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {(root / 'tables').path!r}"
    )
