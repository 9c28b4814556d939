"""The storage root for all job outputs."""

import hashlib
import json
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from spokeline.errors import MissingInputError, SchemaError
from spokeline.execution import register_scope_cleanup, new_scratch_path
from spokeline.files import Location
from spokeline.schemas import TABLES, StagingSpec, TableSpec
from spokeline.storage.staging import StagedCsv
from spokeline.storage.tables import Table, declare_database


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any with the same name. Triggers no computation."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def compute_load_id(df: DataFrame, *delivery_columns: str) -> str:
    """Return a deterministic ID for the set of deliveries in ``df``, so reloading the same set gives the same ID."""
    hashes_df = (
        df.select(*delivery_columns)
        .distinct()
        .selectExpr(f"xxhash64({', '.join(delivery_columns)}) AS hash")
    )
    return hashes_df.selectExpr(
        "format_string('%d_%016x', count(*), coalesce(bit_xor(hash), 0))"
    ).first()[0]


def plain_name(name: str) -> str:
    """Validate that ``name`` is usable as both a folder name and a SQL identifier, and return it."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a lower-case letter and hold only such letters, digits and _"
        )
    return name


class Store:
    """Staged files, tables, views, rejected rows, reports, models and stream checkpoints under one root.

    Tables, views and reports are registered in the catalog under ``database``. Two roots must not share a
    database, so the default database name is derived from the root path.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.database = (
            database
            or f"spokeline_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared folder. Its database is dropped with its scratch scope, if any."""
        store = cls(spark, new_scratch_path(spark, "store"))
        register_scope_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {store.database} CASCADE")
        )
        return store

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> "Store":
        """Open the store at ``root`` and register all its tables, reports and views, even in a new catalog."""
        store = cls(spark, root, database)
        declare_database(store.root, store.database)
        for table in map(store.table, TABLES):
            if table.folder.exists():
                table.read()
        for name in (store.root / "reports").children():
            if (folder := store.root / "reports" / name).has_data():
                store._declare_report(name, spark.read.parquet(folder.path))
        for group_file in sorted((store.root / "views").children()):
            store._declare_views(
                json.loads((store.root / "views" / group_file).read_text())
            )
        return store

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, which may not exist yet."""
        return self._tables.setdefault(spec.name, Table(self.root, self.database, spec))

    def staged(self, spec: StagingSpec) -> StagedCsv:
        """Return the staged CSV dataset for ``spec``, which may not exist yet."""
        return StagedCsv(self.root, spec)

    def model_path(self, name: str) -> str:
        """Return the path where the model ``name`` is saved."""
        return (self.root / "models" / plain_name(name)).path

    def stream_path(self, name: str) -> str:
        """Return the checkpoint path for the stream ``name``."""
        return (self.root / "streams" / name).path

    def set_aside(self, name: str, rejected_df: DataFrame, load_id: str) -> DataFrame:
        """Quarantine a load's rejected rows and return the saved copy. A rerun overwrites only that load's rows."""
        return self._save(
            rejected_df, self.root / "rejected" / name / f"load={load_id}"
        )

    def rejected(self, name: str) -> DataFrame:
        """Read all rejected rows saved under ``name``, with the ``load`` each came from."""
        return self.spark.read.parquet((self.root / "rejected" / name).path)

    def first_outcome(
        self, name: str, load_id: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Save and return the first result of ``compute`` for ``load_id``. Resumed or repeated loads reuse it."""
        folder = self.root / "runs" / load_id / f"{name}.parquet"
        self.once(load_id, name, lambda: self._save(compute(), folder))
        return self.spark.read.parquet(folder.path)

    def publish(
        self, name: str, report_df: DataFrame, *order_by: str | Column
    ) -> DataFrame:
        """Create or replace a report's catalog table and register temp view ``name``, sorted by ``order_by``."""
        saved_df = self._save(report_df, self.root / "reports" / plain_name(name))
        declare_database(self.root, self.database)
        self._declare_report(name, saved_df)
        if order_by:
            saved_df = saved_df.orderBy(*order_by)
        register_views({name: saved_df})
        return saved_df

    def publish_views(self, group: str, views: Mapping[str, str]) -> None:
        """Create or replace a group of views and save their SQL, which must qualify names with ``{database}``."""
        self._declare_views(views)
        (self.root / "views" / f"{plain_name(group)}.json").write_text(
            json.dumps(views, indent=2)
        )

    def report(self, name: str, made_by: str) -> DataFrame:
        """Read a report previously published by the job ``made_by``."""
        folder = self.root / "reports" / name
        if not folder.exists():
            raise MissingInputError(f"report {folder.path}", made_by)
        return self.spark.read.parquet(folder.path)

    def once(self, run_id: str | None, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless ``run_id`` has already completed ``step``. Always run it if ``run_id`` is ``None``."""
        if run_id is None:
            action()
            return
        marker = self.root / "runs" / run_id / step
        if not marker.exists():
            action()
            marker.write_text()

    def _save(self, df: DataFrame, folder: Location) -> DataFrame:
        df.write.parquet(folder.path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def _declare_report(self, name: str, saved_df: DataFrame) -> None:
        table = f"{self.database}.{name}"
        path = (self.root / "reports" / name).path
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).description != path:
                raise SchemaError(
                    f"{table} already exists and does not belong to {path}"
                )
            self.spark.sql(f"DROP TABLE {table}")
        columns_ddl = saved_df.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet COMMENT {path!r} LOCATION {path!r}"
        )

    def _declare_views(self, views: Mapping[str, str]) -> None:
        for name, query in views.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query.format(database=self.database)}"
            )
