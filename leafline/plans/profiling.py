"""Profile a feed's documents and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from leafline.analysis import conformance, estimates, mappings, structure, surprise
from leafline.books import RECORD
from leafline.plans.staging import read_declared_root_fields
from leafline.runtime import materialize
from leafline.sources.tables import read_or_build, read_repartitioned, read_table


def path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, completeness and cardinality of each path under each root tag."""
    return structure.profile_paths(read_repartitioned(spark, data_dir, "xml_messages"))


def infer_path_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each leaf path's data type and whether it is repeated or optional."""
    return structure.path_types(read_repartitioned(spark, data_dir, "xml_messages"))


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by shape (set of paths) to show what a schema must cover."""
    return structure.count_document_shapes(
        read_repartitioned(spark, data_dir, "xml_messages")
    )


def flatten_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overwritten values, attributes and trailing text that flattening would drop."""
    return structure.report_flattening_losses(
        read_repartitioned(spark, data_dir, "xml_messages")
    )


def column_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths whose column names would collide or need quoting."""
    return structure.find_column_name_conflicts(
        read_repartitioned(spark, data_dir, "xml_messages")
    )


def schema_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paths that appear in or disappear from the topic each day."""
    return structure.detect_daily_schema_drift(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def sampled_path_discovery(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the topic's path counts from a deterministic sample of its messages."""
    return estimates.estimate_path_counts(
        read_table(spark, data_dir, "topic_records"), fraction
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each path's most frequent values, such as placeholders and values from repeatedly sent messages."""
    return estimates.find_frequent_values(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def suggest_path_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a declared field for each renamed or namespaced path."""
    return mappings.suggest_mappings(
        read_repartitioned(spark, data_dir, "topic_records"), RECORD
    )


def score_unusual_messages(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute and store per-sender path frequencies, and use them to give each message's shape an anomaly score.

    Pass a storage path as ``model`` to persist the frequencies and reuse them in later runs.
    """
    message_paths = materialize(
        surprise.extract_message_paths(
            read_repartitioned(spark, data_dir, "topic_records")
        )
    )
    return surprise.score(
        message_paths,
        read_or_build(
            spark, model, lambda: surprise.count_path_frequencies(message_paths)
        ),
    )


def check_declared_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the zone and catalog tables against each declared schema."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_zone", "processed_zone", "book_rows")
    }
    return conformance.validate_table_schemas(
        tables, read_table(spark, data_dir, "declared_fields")
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document against its root tag's schema, reporting missing fields, type mismatches and extra fields."""
    documents = read_repartitioned(spark, data_dir, "xml_messages").select(
        "message_id", "xml_content"
    )
    return conformance.validate_documents(
        documents, read_declared_root_fields(spark, data_dir)
    ).drop("xml_content")
