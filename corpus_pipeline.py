"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of input tables. All but the
last preserve the input columns. Each stage's docstring describes how it handles nulls, empty texts and duplicates;
every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spokeline.execution import materialize
from spokeline.llm.decontamination import drop_contaminated
from spokeline.llm.jaccard_join import drop_near_duplicates
from spokeline.llm.language_id import LanguageIdentifier
from spokeline.llm.packing import pack_documents
from spokeline.llm.queries import (
    PACKING_TOKENIZER,
    configure_text_batching,
    read_table,
    resolve_tokenizer_path,
)
from spokeline.llm.secret_scan import REDACTION_MARKER, redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled documents and drop texts that clearly match no known language.

    Null texts and texts with no letters are dropped. Documents without a ``lang`` are classified by text like the rest.
    """
    return LanguageIdentifier.fit(docs).keep_identified(configure_text_batching(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the smallest ``doc_id`` in each group.

    Null IDs sort last. Null and empty texts are never treated as duplicate text.
    """
    return drop_near_duplicates(configure_text_batching(docs))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of an item in the ``benchmark`` table.

    Each row is checked on its own text, regardless of its ID. Null and empty texts are kept.
    """
    return drop_contaminated(
        configure_text_batching(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update ``n_chars``. No rows are dropped, and clean rows are unchanged."""
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(configure_text_batching(docs)).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks, each with its IDs and its position in a 2,048-token sequence."""
    return pack_documents(
        configure_text_batching(docs), resolve_tokenizer_path(PACKING_TOKENIZER)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
