import hashlib
import math
import random
from fractions import Fraction

import pytest

from spokeline.operators.datasets import split_by_year, stratified_sample
from tests.support import parse_timestamp, make_dataframe, values

ROW_SCHEMA = "ride_id string, log_duration double, hour long, month long"


def test_years_are_split_at_midnight(spark):
    times = [
        "2024-12-31 23:59:59.999",
        "2025-01-01",
        "2025-12-31 23:59:59.999",
        "2026-01-01",
        "2027-01-01",
    ]
    train, test = split_by_year(
        make_dataframe(
            spark,
            [(parse_timestamp(time),) for time in times],
            "started_at timestamp_ntz",
        )
    )
    assert values(train, "started_at") == [
        parse_timestamp(times[1]),
        parse_timestamp(times[2]),
    ]
    assert values(test, "started_at") == [parse_timestamp(times[3])]


@pytest.mark.parametrize("share", [Fraction(1, 10), Fraction(7, 100)])
def test_stratified_sample_takes_exact_share_in_hash_order_even_with_duplicate_ride_ids(
    spark, share
):
    def expected_sample(stratum: list[tuple]) -> list[tuple]:
        sorted_rows = sorted(
            stratum, key=lambda row: (hashlib.md5(row[0].encode()).hexdigest(), row)
        )
        return sorted_rows[: math.ceil(share * len(stratum))]

    rng = random.Random(8)
    strata = [
        [(f"R{n}", 1.0, 0, size) for n in range(size)]
        for size in (1, 10, 11, 30, 100, 5000)
    ]
    strata.append([("copies", 1.0, 0, -1)] * 3000)
    strata.append(
        [
            ("one ride", rng.choice([2.0, rng.random()]), rng.randrange(6), -2)
            for _ in range(3000)
        ]
    )
    df = make_dataframe(
        spark, [row for stratum in strata for row in stratum], ROW_SCHEMA
    ).repartition(5)
    sample = stratified_sample(df, share, ["month", "hour_bucket"])
    assert sorted(sample.collect()) == sorted(
        row for stratum in strata for row in expected_sample(stratum)
    )
