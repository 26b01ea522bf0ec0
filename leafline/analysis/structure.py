"""Profile a feed with an unknown schema: paths, types, variants and drift. Malformed documents are skipped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from leafline.functions.names import TIME_COLUMNS
from leafline.functions.text import (
    ascii_lower,
    has_text,
    matches_fully,
    strip_xml_space,
)
from leafline.functions.typed import from_text
from leafline.functions.utc import utc_date
from leafline.operators.flatten import list_elements, list_paths
from leafline.operators.joins import lookup
from leafline.runtime import materialize

# A leading zero indicates an identifier, such as an ISBN, that a numeric cast would corrupt.
_CANONICAL_INTEGER_PATTERN = r"-?(0|[1-9][0-9]{0,17})"

# XML forbids this character, so different tag sequences joined with it cannot collide.
_ROUTE_SEP = "\x01"


def profile_paths(documents: DataFrame, column: str = "xml_content") -> DataFrame:
    """Compute occurrence, non-blank and distinct value counts, and maximum value length, per root and path."""
    elements = _explode_elements(documents, column, "text", "last").filter(
        F.col("path") != ""
    )
    value = F.when(F.col("last") & has_text(F.col("text")), F.col("text"))
    return (
        elements.withColumn("value", value)
        .groupBy("root", "path")
        .agg(
            F.count_if("last").alias("documents"),
            F.count("*").alias("elements"),
            F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def path_types(documents: DataFrame, column: str = "xml_content") -> DataFrame:
    """Infer the narrowest type for all values per root and leaf path, and flag repeated and optional paths."""
    parsed = list_elements(
        documents.select(column), column, ["text", "childless"], "skip", repeats=True
    )
    # Sort by path so repeated elements are adjacent. Keep the root entry to count documents.
    leaves = F.sort_array(
        F.filter(
            "elements", lambda element: element["childless"] | (element["path"] == "")
        )
    )

    def flag_repeated(leaf: Column, index: Column) -> Column:
        is_repeated = F.get("leaves", index - 1)["path"].eqNullSafe(leaf["path"])
        return F.struct(
            leaf["path"].alias("path"),
            leaf["text"].alias("text"),
            is_repeated.alias("again"),
        )

    text = F.col("text")
    type_checks = {
        "boolean": text.isin("true", "false"),
        "bigint": matches_fully(text, _CANONICAL_INTEGER_PATTERN),
        "double": matches_fully(text, _CANONICAL_INTEGER_PATTERN + r"(\.[0-9]+)?"),
        "date": F.when(text.isNotNull(), from_text(text, DateType()).isNotNull()),
    }
    inferred_type = F.coalesce(
        *[F.when(F.bool_and(check), name) for name, check in type_checks.items()],
        F.lit("string")
    )
    paths = materialize(
        parsed.select("root", leaves.alias("leaves"))
        .select("root", F.inline(F.transform("leaves", flag_repeated)))
        .withColumn("text", strip_xml_space(text))
        .groupBy("root", "path")
        .agg(
            inferred_type.alias("inferred_type"),
            F.bool_or("again").alias("repeated"),
            F.count_if(~F.col("again")).alias("have"),
        )
    )
    root_counts = paths.filter(F.col("path") == "").select(
        "root", F.col("have").alias("documents")
    )
    return lookup(paths.filter(F.col("path") != ""), root_counts, ["root"]).select(
        "root",
        "path",
        "inferred_type",
        "repeated",
        (F.col("have") < F.col("documents")).alias("optional"),
    )


def count_document_shapes(
    documents: DataFrame, column: str = "xml_content"
) -> DataFrame:
    """Return the document count and lowest ``message_id`` for each root and set of paths."""
    return (
        list_paths(documents.select("message_id", column), column, "skip")
        .groupBy("root", F.array_join(F.sort_array("paths"), " ").alias("shape"))
        .agg(
            F.count("*").alias("documents"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def report_flattening_losses(
    documents: DataFrame, column: str = "xml_content"
) -> DataFrame:
    """Count what flattening drops per root and path: ``overwritten`` values, ``attributes`` and text ``tails``."""
    return (
        _explode_elements(documents, column, "text", "last", "attributes", "tail")
        .groupBy("root", "path")
        .agg(
            F.count_if(~F.col("last") & has_text(F.col("text"))).alias("overwritten"),
            F.sum("attributes").alias("attributes"),
            F.count_if(has_text(F.col("tail"))).alias("tails"),
        )
        .filter(F.greatest("overwritten", "attributes", "tails") > 0)
    )


def find_column_name_conflicts(
    documents: DataFrame, column: str = "xml_content", sep: str = "_"
) -> DataFrame:
    """Find paths that would collide or need quoting if used as column names."""
    parsed = list_paths(documents.select(column), column, "skip", sep=_ROUTE_SEP)
    paths = (
        parsed.select(F.explode("paths").alias("route"))
        .groupBy(F.replace("route", F.lit(_ROUTE_SEP), F.lit(sep)).alias("path"))
        .agg(F.count_distinct("route").cast("int").alias("routes"))
    )
    lowercase_path = ascii_lower(F.col("path"))
    return paths.withColumns(
        {
            "case_twins": (
                F.count("*").over(Window.partitionBy(lowercase_path)) - 1
            ).cast("int"),
            "reserved": lowercase_path.isin(*TIME_COLUMNS),
            "needs_quoting": F.col("path").rlike("[^A-Za-z0-9_]"),
        }
    ).filter(
        (F.col("routes") > 1)
        | (F.col("case_twins") > 0)
        | F.col("reserved")
        | F.col("needs_quoting")
    )


def detect_daily_schema_drift(log: DataFrame) -> DataFrame:
    """Label each path per arrival date as new, steady, gone or returned since the previous day with valid data."""
    parsed = list_paths(log, "msg_value", "skip")
    # The empty path represents the root and marks every day that has a valid message.
    occurrences = parsed.select(
        utc_date("processing_time").alias("day"),
        F.explode(F.array_append("paths", "")).alias("path"),
    )
    counts = materialize(occurrences.groupBy("day", "path").count())
    path_window = Window.partitionBy("path").orderBy("day")
    days = counts.filter(F.col("path") == "").select(
        "day", F.lead("day").over(path_window).alias("next_day")
    )

    def build_entry(day_column: str, count: Column, previous_count: Column) -> Column:
        return F.struct(
            F.col(day_column).alias("day"),
            count.alias("messages"),
            previous_count.alias("previous_messages"),
        )

    # Emit each count for its own day, and again as the next day's previous count.
    entries = F.array(
        build_entry("day", F.col("count"), F.lit(0)),
        build_entry("next_day", F.lit(0), F.col("count")),
    )
    status = (
        F.when(F.col("messages") == 0, "gone")
        .when(F.col("previous_messages") > 0, "steady")
        .when(F.row_number().over(path_window) == 1, "new")
        .otherwise("returned")
    )
    return (
        lookup(counts.filter(F.col("path") != ""), days, ["day"])
        .select("path", F.inline(entries))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "path")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("previous_messages").alias("previous_messages"),
        )
        .select(
            F.col("day").alias("arrival_date"),
            "path",
            "messages",
            "previous_messages",
            status.alias("status"),
        )
    )


def _explode_elements(documents: DataFrame, column: str, *properties: str) -> DataFrame:
    parsed = list_elements(
        documents.select(column), column, properties, "skip", repeats=True
    )
    return parsed.select("root", F.inline("elements"))
