"""Strict JSON parsing of fetched documents, on the JVM."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline

from spokeline.execution import repartition_across_cores
from spokeline.operators.validation import with_failure_reason

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_documents(
    raw_df: DataFrame, schema_ddl: str, checks: Mapping[str, str]
) -> DataFrame:
    """Replace ``body`` with a ``document`` struct parsed using ``schema_ddl`` and a failure ``reason`` (null if valid).

    ``checks`` maps each reason to a SQL predicate that valid documents satisfy. The first failure is reported.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, append a sentinel key that the
    # body cannot contain (its own hash). The body is exactly one value if and only if that key is second and last.
    envelope = from_json(
        expr("""concat('{"entries": {"document": ', body, ', "', seal, '": null}}')"""),
        f"entries MAP<STRING, STRUCT<{schema_ddl}>>, corrupt STRING",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )
    is_single_json_value = (
        "corrupt IS NULL AND map_keys(entries) = array('document', seal)"
    )
    conditions = {
        "no body": "has_body",
        "malformed JSON or a value of the wrong type": is_single_json_value,
        **checks,
    }
    metadata_columns = [name for name in raw_df.columns if name != "body"]
    hashed_df = repartition_across_cores(raw_df).selectExpr(
        "*", "body != '' AS has_body", "md5(body) AS seal"
    )
    # Expand the struct with a generator so that predicate pushdown does not parse the JSON a second time.
    parsed_df = hashed_df.select(
        *metadata_columns, "has_body", "seal", inline(array(envelope))
    )
    documents_df = parsed_df.withColumn("document", expr("entries['document']"))
    return with_failure_reason(documents_df, conditions).select(
        *metadata_columns, "document", "reason"
    )


def get_invalid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the ID, timestamp and failure reason of each invalid document."""
    return parsed_df.filter("reason IS NOT NULL").drop("document")
