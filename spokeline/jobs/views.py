"""Publish the training datasets as persistent catalog views that reflect the current feature table."""

from spokeline.functions.clock import hour_bucket_sql
from spokeline.operators.datasets import (
    SAMPLE_FRACTION,
    STRATA_COLUMNS,
    TEST_YEAR,
    TRAIN_YEAR,
)
from spokeline.schemas import (
    FEATURE_SCHEMA,
    FEATURE_TABLE,
    LABEL_COLUMN,
    MODEL_FEATURES,
)
from spokeline.storage.store import Store
from spokeline.storage.tables import MONTH_COLUMN

_INPUT_COLUMNS_SQL = ", ".join([LABEL_COLUMN, *MODEL_FEATURES])
_STRATA_COLUMNS_SQL = ", ".join(STRATA_COLUMNS)

# As in ``stratified_sample``, rank only the hash shard in which a stratum reaches its sample quota.
_TUNING_SAMPLE_SQL = f"""
    WITH hashed AS (
        SELECT *, {hour_bucket_sql("hour")} AS hour_bucket, substring(md5(ride_id), 1, 2) AS shard
        FROM {{database}}.train_input
    ), counted AS (
        SELECT {_STRATA_COLUMNS_SQL}, shard, count(*) AS n FROM hashed GROUP BY ALL
    ), shards AS (
        SELECT *, (sum(n) OVER (PARTITION BY {_STRATA_COLUMNS_SQL}) * {SAMPLE_FRACTION.numerator} - 1) div {SAMPLE_FRACTION.denominator}
                  + 1 + n - sum(n) OVER (PARTITION BY {_STRATA_COLUMNS_SQL} ORDER BY shard) AS wanted
        FROM counted
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {_STRATA_COLUMNS_SQL} ORDER BY md5(ride_id), ride_id, {_INPUT_COLUMNS_SQL}) AS place
        FROM hashed JOIN shards USING ({_STRATA_COLUMNS_SQL}, shard)
        WHERE wanted > 0 AND wanted < n
    )
    SELECT {_INPUT_COLUMNS_SQL} FROM hashed JOIN shards USING ({_STRATA_COLUMNS_SQL}, shard) WHERE wanted >= n
    UNION ALL
    SELECT {_INPUT_COLUMNS_SQL} FROM ranked WHERE place <= wanted"""

_SAMPLE_DISTRIBUTION_SQL = f"""
    SELECT {_STRATA_COLUMNS_SQL}, count(*) AS sampled_rows, round(100D * count(*) / sum(count(*)) OVER (), 4) AS pct_of_sample
    FROM (SELECT *, {hour_bucket_sql("hour")} AS hour_bucket FROM {{database}}.tuning_sample)
    GROUP BY {_STRATA_COLUMNS_SQL}"""


def publish_training_views(
    store: Store, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> list[str]:
    """Publish views of the train and test sets, their model inputs, the tuning sample and its distribution.

    Existing views are replaced. Later sessions can access them through :meth:`Store.open`. Returns the view names.
    """
    store.table(FEATURE_TABLE).read()
    features_sql = f"SELECT {', '.join(FEATURE_SCHEMA.names)} FROM {{database}}.{FEATURE_TABLE.name}"
    views = {
        "train": f"{features_sql} WHERE {MONTH_COLUMN} LIKE '{train_year:04d}-%'",
        "test": f"{features_sql} WHERE {MONTH_COLUMN} LIKE '{test_year:04d}-%'",
        "train_input": f"SELECT ride_id, {_INPUT_COLUMNS_SQL} FROM {{database}}.train",
        "test_input": f"SELECT {_INPUT_COLUMNS_SQL} FROM {{database}}.test",
        "tuning_sample": _TUNING_SAMPLE_SQL,
        "sample_distribution": _SAMPLE_DISTRIBUTION_SQL,
    }
    store.publish_views("training", views)
    return list(views)
