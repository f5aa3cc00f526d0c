"""Jobs that process OpenAPI documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logweir.operators import spec_examples
from logweir.operators.lookups import filter_by_keys
from logweir.operators.spec_examples import BAD_JSON, DEFAULT_SEED, NO_PATHS
from logweir.operators.spec_structure import with_searches
from logweir.operators.spec_versions import get_latest_per_service
from logweir.schemas import API_SPECS, LONG, STRING, TIMESTAMP, build_schema
from logweir.sources.documents import Layout, read_documents, write_documents
from logweir.sources.filesystem import FileSystem
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.tables import Table, write_new_table
from logweir.sources.workspace import materialize

NO_SERVICE = "no_service"

_CATALOG_SCHEMA = build_schema(
    service=STRING,
    spec_id=LONG,
    published_at=TIMESTAMP,
    path_count=LONG,
    uploads=LONG,
    spec_json=STRING,
)


def write_parameter_examples(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = DEFAULT_SEED,
    source_layout: Layout = "table",
) -> DataFrame:
    """Write an example for every parameter to the table ``OUTPUT/examples`` and return that table.

    Invalid documents do not fail the run; they are quarantined unchanged in the table ``OUTPUT/set_aside``.
    """
    validated = spec_examples.validate_specs(
        read_documents(spark, source, source_layout)
    )
    results = spec_examples.generate_examples_or_errors(validated, seed)
    FileSystem(spark, output).make_new_folder(f"{output}/examples")
    examples_table = Table(spark, f"{output}/examples", results.drop("fault").schema)
    with examples_table.staging(results, "examples", aside=col("fault")) as (
        _,
        invalid_specs,
    ):
        write_new_table(invalid_specs, f"{output}/set_aside")
    examples_table.publish("examples")
    return examples_table.create_if_absent().read()


def annotate_documents(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = DEFAULT_SEED,
    source_layout: Layout = "table",
    output_layout: Layout = "table",
) -> None:
    """Write every document with examples added to its parameter schemas. Invalid ones pass through unchanged."""
    specs = read_documents(spark, source, source_layout)
    write_documents(spec_examples.annotate(specs, seed), output, output_layout)


def quarantine_documents(
    spark: SparkSession, source: str, output: str, source_layout: Layout = "table"
) -> DataFrame:
    """Write and return the documents that cannot be annotated, unchanged, with the error reason and location."""
    validated = spec_examples.validate_specs(
        read_documents(spark, source, source_layout)
    )
    return write_new_table(spec_examples.get_invalid_documents(validated), output)


def _join_spec_texts(versions: DataFrame, texts: DataFrame) -> DataFrame:
    """Join spec texts to the narrow version rows, using a shuffle hash join so the texts are streamed, not sorted."""
    return texts.join(versions.hint("shuffle_hash"), "spec_id")


class SpecCatalog:
    """Catalog of each service's ``current`` document that handles late, duplicate and malformed uploads.

    Uploads that are invalid or have no service are quarantined in ``set_aside`` with a reason.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.current = KeyedTable(
            spark, f"{root}/current", _CATALOG_SCHEMA, ["service"]
        )
        self.set_aside = Table(
            spark, f"{root}/set_aside", build_schema(API_SPECS, reason=STRING)
        )
        self._seen = Table(spark, f"{root}/seen", build_schema(spec_id=LONG))

    def apply(self, uploads: DataFrame, batch_id: str) -> None:
        """Merge a batch of uploads into the catalog, skipping any already processed in an earlier batch.

        A failed batch must be retried with the same ``batch_id`` before the next batch is applied.
        """
        new_uploads = filter_by_keys(uploads, self._seen.read(), "anti")
        reason = (
            when(col("service").isNull(), NO_SERVICE)
            .when(~col("is_json"), BAD_JSON)
            .when(col("path_count").isNull(), NO_PATHS)
        )
        validated = materialize(
            with_searches(new_uploads).withColumn("reason", reason).drop("spec_json")
        )
        valid_uploads = validated.filter(col("reason").isNull()).withColumn(
            "uploads", lit(1)
        )
        stored = self.current.read().join(
            valid_uploads.select("service").distinct(), "service", "semi"
        )
        versions = stored.drop("spec_json").unionByName(
            valid_uploads, allowMissingColumns=True
        )
        upload_counts = versions.groupBy("service").agg(
            F.sum("uploads").alias("uploads")
        )
        latest = (
            versions.drop("uploads")
            .join(get_latest_per_service(versions), "spec_id", "semi")
            .join(upload_counts, "service")
        )
        texts = uploads.select("spec_id", "spec_json")
        stored_texts = stored.select("spec_id", "spec_json").join(
            texts.hint("shuffle_hash"), "spec_id", "anti"
        )
        self.current.upsert(
            _join_spec_texts(latest, texts.union(stored_texts)), batch_id
        )
        self.set_aside.append_once(
            _join_spec_texts(validated.filter(col("reason").isNotNull()), texts),
            batch_id,
        )
        self._seen.append_once(validated, batch_id)
