"""Staged CSV outputs with headers, used to exchange data between loads and with external tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeline.errors import MissingInputError
from spokeline.files import Location
from spokeline.schemas import StagingSpec
from spokeline.sources.csv_files import CSV_DIALECT, read_csv

# The partition column of outputs partitioned by delivery, and its default value when no delivery is given.
DELIVERY, _WHOLE_OUTPUT = "delivery", "whole"

_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "partitionOverwriteMode": "dynamic",
    # Multiline CSV files are not splittable, so keep each file small enough for one task.
    "maxRecordsPerFile": 250_000,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


class StagedCsv:
    """A staged CSV dataset. Values round-trip exactly, regardless of the session time zone."""

    def __init__(self, root: Location, spec: StagingSpec):
        self.spark = root.spark
        self.spec = spec
        self.folder = root / "staged" / spec.name
        self._folders = (
            [*spec.split_by, DELIVERY] if spec.by_delivery else list(spec.split_by)
        )

    def write(self, df: DataFrame, is_balanced: bool = False) -> None:
        """Overwrite the output or delivery partitions present in ``df``. Partition columns are not stored in the files.

        If ``is_balanced`` is true, ``df`` is written without repartitioning.
        """
        # Rows with a delivery column are already co-located from the read, so they need no shuffle.
        partitioned_df = (
            df if is_balanced or DELIVERY in df.columns else self._arrange(df)
        )
        df = self._delivered(partitioned_df).selectExpr(
            *self.spec.schema.names, *self._folders
        )
        options = _WRITE_OPTIONS
        if self.spec.compress_by:
            df = df.sortWithinPartitions(*self._folders, *self.spec.compress_by)
            options = options | _GZIP_OPTIONS
        # The first write has nothing to overwrite, so avoid the commit that moves partitions one at a time.
        mode = "overwrite" if self.folder.exists() else "errorifexists"
        df.write.options(**options).partitionBy(self._folders).csv(
            self.folder.path, mode=mode
        )

    def clear(self, partitions_df: DataFrame) -> None:
        """Overwrite each output or delivery partition listed in ``partitions_df`` with a header-only file."""
        headers_df = self._delivered(partitions_df).select(
            *self._folders, lit(",".join(self.spec.schema.names))
        )
        writer = headers_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self._folders).text(self.folder.path)

    def exists(self) -> bool:
        """Return whether the dataset exists, ignoring temporary files left by an interrupted write."""
        return self.folder.has_data() or (self.folder / "_SUCCESS").exists()

    def outputs(self) -> DataFrame:
        """Return the ``split_by`` values of the existing outputs, using only the file listing."""
        return (
            self.spark.read.format("binaryFile")
            .load(self.folder.path)
            .select(*self.spec.split_by)
            .distinct()
        )

    def parts(self) -> list[str]:
        """Return the partition values of the first ``split_by`` column, such as the staged months."""
        return self.folder.partition_values(self.spec.split_by[0])

    def has_part(self, partition: str) -> bool:
        """Return whether ``partition`` is in :meth:`parts`, without listing all partitions."""
        return self._part_folder(partition).exists()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read all staged rows, or only the given :meth:`parts`, with the declared schema and ``split_by`` columns."""
        if partitions is None:
            if not self.exists():
                raise MissingInputError(
                    f"staged output {self.folder.path}", self.spec.made_by
                )
            sources = [self.folder]
        else:
            if missing := sorted(
                {partition for partition in partitions if not self.has_part(partition)}
            ):
                raise MissingInputError(
                    f"staged {self.spec.name} of {', '.join(missing)}",
                    self.spec.made_by,
                )
            sources = [self._part_folder(partition) for partition in partitions]
        return read_csv(sources, self.spec.schema, self.folder, self.spec.split_by)

    def _part_folder(self, partition: str) -> Location:
        return self.folder / f"{self.spec.split_by[0]}={partition}"

    def _delivered(self, df: DataFrame) -> DataFrame:
        return (
            df
            if DELIVERY in df.columns
            else df.withColumn(DELIVERY, lit(_WHOLE_OUTPUT))
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        split_by = self.spec.split_by
        order_by = self.spec.order_by
        if not order_by:
            # Output sizes can be skewed; rebalancing spreads a large output across tasks.
            return df.hint("rebalance", *split_by)
        if not split_by:
            return df.orderBy(*order_by)
        # File creation dominates with many small outputs, so fix the partition count to prevent size-based coalescing.
        num_partitions = self.spark.sparkContext.defaultParallelism
        return df.repartition(num_partitions, split_by[0]).sortWithinPartitions(
            *split_by, *order_by
        )
