"""Queries on the OpenAPI specs in ``api_specs``, alone or joined with ``access_logs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.jobs import specs as jobs
from logweir.operators import (
    api_usage,
    example_requests,
    spec_examples,
    spec_refs,
    spec_structure,
    spec_versions,
)
from logweir.sources.datasets import read_parquet, read_table, get_table_path
from logweir.sources.workspace import new_scratch_path


def _read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_specs")


def _read_catalog_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return spec_versions.get_current_documents(
        _read_specs(spark, data_dir)
    ), read_table(spark, data_dir, "access_logs")


def _get_node_examples(spark: SparkSession, data_dir: str, *types: str) -> DataFrame:
    return spec_examples.typed_node_examples(_read_specs(spark, data_dir)).filter(
        col("schema_type").isin(*types)
    )


def spec_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parameters from all specs."""
    return spec_structure.extract_spec_parameters(_read_specs(spark, data_dir))


def spec_schema_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nodes of all parameter schemas."""
    return spec_structure.schema_nodes(_read_specs(spark, data_dir))


def spec_ref_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of references between component schemas."""
    return spec_refs.compute_ref_closure(_read_specs(spark, data_dir))


def spec_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error that prevents example generation for each quarantined spec, with its location."""
    quarantined = jobs.quarantine_documents(
        spark,
        get_table_path(data_dir, "api_specs"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select("spec_id", "error", "faulty_nodes", "pointer")


def spec_parameter_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example value for every parameter in every valid spec."""
    return jobs.write_parameter_examples(
        spark,
        get_table_path(data_dir, "api_specs"),
        new_scratch_path(spark, "examples"),
    )


def annotate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spec with examples added to its parameter schemas."""
    output_path = new_scratch_path(spark, "annotated")
    jobs.annotate_documents(spark, get_table_path(data_dir, "api_specs"), output_path)
    return read_parquet(spark, output_path)


def example_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example for each string node: its first enum value, a format-specific constant or the default."""
    return _get_node_examples(spark, data_dir, "string")


def example_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example for each integer node: a deterministic sample within its bounds, or the default."""
    return _get_node_examples(spark, data_dir, "integer")


def example_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example for each number and boolean node, using a type-specific constant."""
    return _get_node_examples(spark, data_dir, "number", "boolean")


def example_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example for each array node: a list containing its item example, or the default."""
    return _get_node_examples(spark, data_dir, "array")


def example_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an example for each object node: its property examples in order, or the default."""
    return _get_node_examples(spark, data_dir, "object")


def spec_body_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate examples for request bodies, responses and component schemas."""
    return spec_examples.body_examples(_read_specs(spark, data_dir))


def resolved_ref_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate examples for parameters whose schemas use ``$ref``, resolving the referenced components."""
    return spec_examples.resolved_ref_examples(_read_specs(spark, data_dir))


def spec_example_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generated examples that violate a constraint in their own schema."""
    return spec_examples.find_example_conflicts(_read_specs(spark, data_dir))


def spec_example_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ready-to-send request per endpoint in every valid spec."""
    return example_requests.example_requests(_read_specs(spark, data_dir))


def spec_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter changes between consecutive versions of each service's spec."""
    return spec_versions.diff_versions(_read_specs(spark, data_dir))


def endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and errors for each endpoint in the current specs."""
    return api_usage.endpoint_traffic(*_read_catalog_and_logs(spark, data_dir))


def undocumented_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API requests that are not documented in any current spec."""
    return api_usage.find_undocumented_requests(
        *_read_catalog_and_logs(spark, data_dir)
    )


def query_parameter_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logged query strings against their endpoints' declared parameters and return the violations."""
    return api_usage.query_parameter_violations(
        *_read_catalog_and_logs(spark, data_dir)
    )


def observed_parameter_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an example value observed in the logs for each declared query parameter."""
    return api_usage.get_observed_parameter_examples(
        *_read_catalog_and_logs(spark, data_dir)
    )
