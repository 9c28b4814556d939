"""Integer encoding and target-based ordering of the categorical zone features.

Lexicographic order carries no signal, so each code also has a ``place``: the zone's rank by the deviation of its mean
label from the global mean. A single tree split can then separate slow zones from fast ones regardless of their names.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokeline.errors import MissingInputError
from spokeline.execution import materialize
from spokeline.files import Location
from spokeline.operators.grouping import aggregate, create_key_table
from spokeline.schemas import CATEGORICAL_FEATURES, LABEL_COLUMN

# Smoothing weight, in rows, that shrinks each zone's mean label towards the global mean.
PRIOR_ROWS = 20

_CODE_SCHEMA = "feature string, cell string, code long, place long"


@dataclass(frozen=True)
class CategoryCodes:
    """Encodes each feature's k training cells as 0 to k - 1 in lexicographic order, and unseen cells as k."""

    table: DataFrame
    """Lookup table of ``feature``, ``cell``, ``code`` and ``place``. The row for code k has a null cell."""
    unseen: dict[str, tuple[int, int]]
    """Per feature, the fallback code k and its rank, which is that of an average zone."""

    @classmethod
    def learn(
        cls, train_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "CategoryCodes":
        """Fit the encoding. Window partitions hold one row per zone, so they are bounded by the station count."""
        scaled_df = train_df.selectExpr(
            *features,
            f"bigint(try_cast({LABEL_COLUMN} AS decimal(18, 9)) * {10**9}) AS billionths",
        )
        unpivoted_df = scaled_df.unpivot(
            "billionths", list(features), "feature", "cell"
        ).filter("cell IS NOT NULL")
        fallback_df = create_key_table(train_df.sparkSession, "feature", features)
        # Fixed-point sums are exact, so row order cannot affect the ranks. Summing two longs is faster than one decimal.
        integer_sum, fraction_sum = (
            f"cast(sum(billionths {op} {10**9}) AS decimal(19, 0))"
            for op in ("div", "%")
        )
        agg_exprs = (
            "count(billionths) AS n",
            f"cast({integer_sum} + {fraction_sum} * 0.000000001BD AS decimal(28, 9)) AS total",
        )
        stats_df = aggregate(
            unpivoted_df.unionByName(fallback_df, allowMissingColumns=True),
            ["feature", "cell"],
            *agg_exprs,
        )
        global_mean = "try_divide(double(sum(total) OVER (PARTITION BY feature)), sum(n) OVER (PARTITION BY feature))"
        codes_df = materialize(
            stats_df.selectExpr(
                "*",
                f"coalesce((total - n * {global_mean}) / (n + {PRIOR_ROWS}), 0) AS effect",
            ).selectExpr(
                "feature",
                "cell",
                "row_number() OVER (PARTITION BY feature ORDER BY cell NULLS LAST) - 1L AS code",
                "row_number() OVER (PARTITION BY feature ORDER BY effect, cell) - 1L AS place",
            )
        )
        unseen = {
            row.feature: (row.code, row.place)
            for row in codes_df.filter("cell IS NULL").collect()
        }
        return cls(codes_df, {feature: unseen[feature] for feature in features})

    def save(self, path: str) -> None:
        """Write the codes to ``path``, overwriting any existing ones."""
        output_dir = Location(self.table.sparkSession, path)
        self.table.write.parquet(output_dir.path, mode="overwrite")
        (output_dir / "_unseen.json").write_text(json.dumps(self.unseen))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        """Load the codes saved at ``path``."""
        if not (unseen_file := Location(spark, path) / "_unseen.json").exists():
            raise MissingInputError(f"the code table {path}", "encode-zones")
        unseen = {
            feature: tuple(fallback)
            for feature, fallback in json.loads(unseen_file.read_text()).items()
        }
        return cls(spark.read.schema(_CODE_SCHEMA).parquet(path), unseen)

    def names(self, features: Sequence[str]) -> list[str]:
        """Return ``features`` with each categorical feature replaced by its encoded column name."""
        return [f"{name}_place" if name in self.unseen else name for name in features]

    def sizes(self) -> dict[str, int]:
        """Return the cardinality of each encoded column."""
        return {
            f"{feature}_place": code + 1 for feature, (code, _) in self.unseen.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_place`` column for each categorical feature, null only where the input is null."""
        for feature, (_, unseen_rank) in self.unseen.items():
            lookup_df = self.table.filter(f"feature = '{feature}'").selectExpr(
                "cell AS known_cell", "place AS known_place"
            )
            df = df.join(lookup_df, expr(f"{feature} = known_cell"), "left").selectExpr(
                "* EXCEPT (known_cell, known_place)",
                f"if({feature} IS NULL, NULL, coalesce(known_place, {unseen_rank})) AS {feature}_place",
            )
        return df

    def usage(self, splits_df: DataFrame) -> DataFrame:
        """Return the code and the train and test row counts for each cell found in either split."""
        counts_df = aggregate(
            splits_df.unpivot("split", list(self.unseen), "feature", "cell"),
            ["feature", "cell"],
            "count_if(split = 'train') AS train_rows",
            "count_if(split = 'test') AS test_rows",
        )
        unseen_cases = " ".join(
            f"WHEN '{feature}' THEN {code}"
            for feature, (code, _) in self.unseen.items()
        )
        return counts_df.join(self.table, ["feature", "cell"], "left").selectExpr(
            "feature",
            "cell",
            f"coalesce(code, CASE feature {unseen_cases} END) AS code",
            "train_rows",
            "test_rows",
        )
