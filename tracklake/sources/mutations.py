"""Mutation batches sent to the service, with its answers.

Only acknowledged mutations change state: response code 'OK', no batch error
and a payload that parses as JSON. Payloads are decoded with Spark's variant
type, so each operator extracts just the fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ["sent_ts", "batch_id", "seq"]


def with_document(rows: DataFrame, text: str) -> DataFrame:
    """Add the parsed JSON of a text column as `doc`, null if it isn't complete.

    Of a key that an object repeats, the last value counts. Spark otherwise
    rejects the whole document, a choice that is made for each session.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumn("doc", F.try_parse_json(text))


def acknowledged(mutations: DataFrame, target: str | None = None,
                 op: str | None = None) -> DataFrame:
    """Acknowledged mutations of one target and op, with the parsed payload as `doc`.

    A batch may be logged twice as exact copies; each (batch_id, seq) is kept once.
    """
    rows = mutations.filter(
        (F.col("response_code") == "OK") & F.col("batch_error").isNull()
    )
    if target is not None:
        rows = rows.filter(F.col("target") == target)
    if op is not None:
        rows = rows.filter(F.col("op") == op)
    rows = with_document(rows, "payload").filter(F.col("doc").isNotNull())
    return rows.dropDuplicates(["batch_id", "seq"])


def field(path: str, type_: str = "string", doc: str = "doc") -> Column:
    """A payload field by JSON path ('id', 'seed.seedType'); null when absent or of another type."""
    return F.try_variant_get(F.col(doc), f"$.{path}", type_)
