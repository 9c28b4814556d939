"""A Bloom filter that removes non-matching rows before the shuffle of an exact join or aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spokeline.execution import materialize
from spokeline.operators.grouping import aggregate

# Caps the broadcast size for any number of keys. The false positive rate is about 5% at 20 million keys.
MAX_WORDS = 1 << 21


def _hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _bit_mask_expr(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter in which each key sets four bits in one of the 64-bit ``words``."""

    key: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from all keys in ``rows``."""
        return cls._of_hashes(rows.selectExpr(f"{_hash_expr(key)} AS hashed"), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from the duplicate keys in ``rows``. Only the key hashes are shuffled."""
        counts_df = aggregate(
            rows.selectExpr(f"{_hash_expr(key)} AS hashed"), ["hashed"], "count(*) AS n"
        )
        return cls._of_hashes(counts_df.filter("n > 1"), key)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        hash_expr = _hash_expr(self.key)
        might_contain = expr(
            f"pmod({hash_expr}, {MAX_WORDS}) = word_no AND (({_bit_mask_expr(hash_expr)}) & ~word_bits) = 0"
        )
        words_df = broadcast(self.words)
        return rows.join(words_df, might_contain, "left_semi"), rows.join(
            words_df, might_contain, "left_anti"
        )

    @classmethod
    def _of_hashes(cls, hashes_df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        word_index = expr(f"pmod(hashed, {MAX_WORDS}) AS word_no")
        return cls(
            key,
            materialize(
                aggregate(
                    hashes_df,
                    [word_index],
                    f"bit_or({_bit_mask_expr('hashed')}) AS word_bits",
                )
            ),
        )
