"""Parse knowledge base query results in the SPARQL JSON format, stored as one file per page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, posexplode_outer, when

from rainshed.errors import UnreadableInputError
from rainshed.functions.jsontext import parse_object
from rainshed.operators.numbering import number_rows
from rainshed.storage.scratch import stage_with_metrics

_RESULTS_DDL = "results: struct<bindings: array<string>>"


def parse_bindings(pages: DataFrame) -> DataFrame:
    """Parse bindings from result files (``file_name``, ``run_ts``, ``content``), one pull per run.

    A page may be bare or in the ``data`` field of an envelope. Bindings are numbered by file name,
    then by position. An unreadable page raises an error, because each pull is a full snapshot.
    """
    page = explode_outer(
        parse_object(col("content"), _RESULTS_DDL, f"data: struct<{_RESULTS_DDL}>")
    )
    bindings = coalesce("page.results.bindings", "page.data.results.bindings")
    rows = pages.withColumn("page", page).select(
        col("run_ts").alias("pulled_at"),
        "file_name",
        bindings.isNull().alias("unreadable"),
        posexplode_outer(bindings).alias("position", "binding"),
    )
    first_invalid_file = F.min(when(col("unreadable"), col("file_name"))).alias(
        "file_name"
    )
    rows, metrics = stage_with_metrics(rows, "bindings", first_invalid_file)
    if metrics["file_name"]:
        raise UnreadableInputError(f"{metrics['file_name']} holds no query results")

    sort_columns = ["pulled_at", "file_name", "position"]
    numbered = number_rows(
        rows.filter("binding IS NOT NULL"), sort_columns, "binding_id"
    )
    return numbered.select("binding_id", "pulled_at", "binding")
