"""The semantic model: dimension and metric definitions, validation and queries."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from ordermart.functions import money
from ordermart.functions.cleaning import COUNTRY_ALIASES
from ordermart.operators.selection import as_list, filter_in, filter_months
from ordermart.plans.mart import Mart
from ordermart.plans.refresh import refresh_from
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    MONTHLY_STATS,
    PUBLISHED_TABLES,
    REGIONAL_AOV,
    SEMANTIC_FIELDS,
    Table,
)
from ordermart.sources.inputs import create_local_dataframe, read_input
from ordermart.sources.lakehouse import Lakehouse

DIMENSION, METRIC = "dimension", "metric"
WEIGHTED_AOV = "weighted_aov"
SEMANTIC_TABLES = {table.name: table for table in (CUSTOMER_SUMMARY, REGIONAL_AOV)}

_SLICES_DDL = (
    "model_table string, dimension_name string, dimension_value string, metric_name string, "
    "aggregation string, metric_value double"
)
_COLUMN_STATS_DDL = "model_table string, field_name string, stored_type string, n_nulls bigint, n_values bigint"
_DATA_DICTIONARY_DDL = (
    "layer string, table_name string, column_name string, ordinal int, data_type string, "
    "field_role string, aggregation string, description string"
)


class SemanticField(NamedTuple):
    role: str
    aggregation: str | None
    description: str | None


SemanticModel = Mapping[str, Mapping[str, SemanticField]]

DEFAULT_MODEL: SemanticModel = {
    CUSTOMER_SUMMARY.name: {
        "customer_id": SemanticField(DIMENSION, None, "The customer's account code"),
        "customer_name": SemanticField(
            DIMENSION, None, "The name on the customer's profile"
        ),
        "country": SemanticField(
            DIMENSION, None, "The customer's market; null without a profile"
        ),
        "order_month": SemanticField(
            DIMENSION, None, "The month that the orders are dated in"
        ),
        "total_order_count": SemanticField(
            METRIC, "sum", "Valid orders that have an id"
        ),
        "total_order_amount": SemanticField(
            METRIC, "sum", "What those orders brought in"
        ),
        "avg_order_value": SemanticField(
            METRIC, "avg", "The customer's revenue per order that month"
        ),
    },
    REGIONAL_AOV.name: {
        "country": SemanticField(
            DIMENSION, None, "The market; null for orders without a profile"
        ),
        "order_month": SemanticField(
            DIMENSION, None, "The month that the orders are dated in"
        ),
        "total_order_count": SemanticField(
            METRIC, "sum", "The market's valid orders that have an id"
        ),
        "total_order_amount": SemanticField(
            METRIC, "sum", "What those orders brought in"
        ),
        "aov": SemanticField(
            METRIC, "avg", "The market's revenue per order that month"
        ),
    },
}


class UndeclaredField(ValueError):
    """Raised when a requested table, dimension or metric is not available in the model."""


def load_model(semantic_fields: DataFrame) -> SemanticModel:
    """Load a stored model, collecting only declarations of published columns (36 at most)."""
    published_columns = [
        f"('{table.name}', '{column}')"
        for table in PUBLISHED_TABLES
        for column in table.columns
    ]
    declarations = semantic_fields.filter(
        f"(model_table, field_name) IN ({', '.join(published_columns)})"
    )
    model: dict[str, dict[str, SemanticField]] = {}
    for row in declarations.distinct().collect():
        field = SemanticField(row.field_role, row.aggregation, row.description)
        model.setdefault(row.model_table, {})[row.field_name] = field
    return model


def read_model_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a model in the `semantic_fields` schema: CSV with a header, a JSON array or Parquet."""
    reader = spark.read.schema(SEMANTIC_FIELDS.ddl).options(
        multiLine=True, mode="FAILFAST"
    )
    if path.endswith(".csv"):
        return reader.csv(path, header=True, escape='"', enforceSchema=False)
    return reader.json(path) if path.endswith(".json") else reader.parquet(path)


def validate_model(semantic_fields: DataFrame, mart: Mart) -> DataFrame:
    """Validate each declaration, returning its column type, first `finding` and column statistics.

    `n_nulls` is the column's null count, and `n_values` is a dimension's distinct count.
    """
    model = load_model(semantic_fields)
    stats_dfs = [
        create_local_dataframe(
            semantic_fields.sparkSession, StructType.fromDDL(_COLUMN_STATS_DDL)
        )
    ]
    for table in PUBLISHED_TABLES:
        stats_exprs = [
            f"""struct('{table.name}', '{name}', '{table.schema[name].dataType.simpleString()}',
                count_if({name} IS NULL),
                {f"count(DISTINCT {name})" if field.role == DIMENSION else "bigint(NULL)"})"""
            for name, field in model.get(table.name, {}).items()
        ]
        if stats_exprs:
            table_stats = mart[table].selectExpr(
                f"array({', '.join(stats_exprs)}) AS facts"
            )
            stats_dfs.append(table_stats.selectExpr("inline(facts)"))
    is_valid_metric = (
        "stored_type IN ('bigint', 'double') AND aggregation IN ('sum', 'avg')"
    )
    finding = f"""
        CASE WHEN (model_table IN {tuple(table.name for table in PUBLISHED_TABLES)}) IS NOT TRUE
                 THEN 'unknown_table'
             WHEN stored_type IS NULL THEN 'unknown_column'
             WHEN (field_role IN {DIMENSION, METRIC}) IS NOT TRUE THEN 'bad_role'
             WHEN NOT IF(declared_type = 'integer', 'bigint', declared_type) <=> stored_type
                 THEN 'type_mismatch'
             WHEN field_role = '{METRIC}' AND ({is_valid_metric}) IS NOT TRUE THEN 'bad_metric'
             ELSE 'ok' END AS finding"""
    join_keys = ["model_table", "field_name"]
    declarations = semantic_fields.distinct().join(
        reduce(DataFrame.union, stats_dfs), join_keys, "left"
    )
    return declarations.selectExpr(
        *join_keys, "stored_type", finding, "n_nulls", "n_values"
    )


def semantic_model_check(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Run `validate_model` on `model_file`, defaulting to the model stored in `data_dir`."""
    mart = Mart.from_raw(spark, data_dir, shared=[MONTHLY_STATS])
    if model_file:
        return validate_model(read_model_file(spark, model_file), mart)
    return validate_model(read_input(spark, data_dir, SEMANTIC_FIELDS), mart)


def get_valid_fields(
    model: SemanticModel, table: Table
) -> tuple[list[str], dict[str, str]]:
    """Return the dimensions and metrics (with aggregations) that are valid for the table's schema.

    A dimension must name a text or time column, a metric a numeric one with `sum` or `avg`.
    """
    dimensions, metrics = [], {}
    for column in table.schema:
        field = model.get(table.name, {}).get(column.name)
        is_numeric = isinstance(column.dataType, NumericType)
        if field and field.role == DIMENSION and not is_numeric:
            dimensions.append(column.name)
        if (
            field
            and field.role == METRIC
            and is_numeric
            and field.aggregation in ("sum", "avg")
        ):
            metrics[column.name] = field.aggregation
    return dimensions, metrics


def _aggregate_metric(table: Table, metric: str, aggregation: str | None) -> Column:
    if metric == WEIGHTED_AOV:
        return money.total_per("total_order_amount", "sum(total_order_count)").alias(
            metric
        )
    is_money = table.schema[metric].dataType.simpleString() == "double"
    total = money.exact_total(metric) if is_money else F.sum(metric)
    return (
        total if aggregation == "sum" else F.try_divide(total, F.count(metric))
    ).alias(metric)


def _require_declared(
    kind: str, requested: Sequence[str], available: Sequence[str]
) -> None:
    for name in requested:
        if name not in available:
            raise UndeclaredField(
                f"Unknown {kind} {name!r}; choose from {', '.join(available)}"
            )


def query_metrics(
    mart: Mart,
    table_name: str,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: Mapping[str, Sequence[str]] | None = None,
    model: SemanticModel = DEFAULT_MODEL,
) -> DataFrame:
    """Group a semantic table by `dimensions`, aggregating each metric as the model declares.

    Declared averages are unweighted means of the row-level averages. Every table also supports
    `weighted_aov` (revenue / order count). `filters` lists the values to keep per dimension.
    """
    _require_declared("table", [table_name], list(SEMANTIC_TABLES))
    table = SEMANTIC_TABLES[table_name]
    declared_dimensions, aggregations = get_valid_fields(model, table)
    filters = filters or {}
    _require_declared(DIMENSION, [*as_list(dimensions), *filters], declared_dimensions)
    _require_declared(METRIC, as_list(metrics), [*aggregations, WEIGHTED_AOV])
    if not metrics:
        raise ValueError("Ask for at least one metric")

    df = mart[table]
    for dimension, values in filters.items():
        if isinstance(table.schema[dimension].dataType, StringType):
            df = filter_in(df, **{dimension: values})
        else:
            df = filter_months(df, values, dimension)
    aggregates = [
        _aggregate_metric(table, metric, aggregations.get(metric)) for metric in metrics
    ]
    return df.groupBy(*dimensions).agg(*aggregates)


def metric_query(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate customer metrics by country and month, with unweighted and weighted averages."""
    return query_metrics(
        Mart.at(spark, location),
        CUSTOMER_SUMMARY.name,
        metrics=[
            "total_order_count",
            "total_order_amount",
            "avg_order_value",
            WEIGHTED_AOV,
        ],
        dimensions=["country", "order_month"],
        filters={"country": list(COUNTRY_ALIASES)},
    )


def compute_metric_slices(
    spark: SparkSession, mart: Mart, model: SemanticModel
) -> DataFrame:
    """Aggregate every metric by every dimension, scanning each semantic table once."""
    slices = [create_local_dataframe(spark, StructType.fromDDL(_SLICES_DDL))]
    for table in SEMANTIC_TABLES.values():
        dimensions, metrics = get_valid_fields(model, table)
        if not dimensions or not metrics:
            continue
        labels = {"order_month": "date_format(order_month, 'yyyy-MM')"}
        dimension_args = ", ".join(
            f"'{name}', {labels.get(name, name)}" for name in dimensions
        )
        metric_args = ", ".join(
            f"'{name}', '{aggregation}', double({name})"
            for name, aggregation in metrics.items()
        )
        slices.append(
            mart[table]
            .selectExpr(
                f"stack({len(dimensions)}, {dimension_args}) AS (name, value)", *metrics
            )
            .groupBy("name", "value")
            .agg(
                *(
                    _aggregate_metric(table, name, aggregation)
                    for name, aggregation in metrics.items()
                )
            )
            .selectExpr(
                f"'{table.name}'",
                "name",
                "value",
                f"stack({len(metrics)}, {metric_args})",
            )
        )
    return reduce(DataFrame.union, slices)


def semantic_metric_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_metric_slices` with the model stored in `data_dir`."""
    model = load_model(read_input(spark, data_dir, SEMANTIC_FIELDS))
    return compute_metric_slices(spark, Mart.from_raw(spark, data_dir), model)


def attach_model(lake: Lakehouse, model: SemanticModel = DEFAULT_MODEL) -> None:
    """Store the model's roles, aggregations and descriptions as column metadata in the catalog."""
    keys = ("role", "aggregation", "comment")
    for table in PUBLISHED_TABLES:
        column_metadata = {
            column: {key: value for key, value in zip(keys, field) if value is not None}
            for column, field in model.get(table.name, {}).items()
        }
        lake.annotate(table, column_metadata)


def describe_published_columns(lake: Lakehouse) -> DataFrame:
    """List every published column with its type and semantic metadata from the catalog."""
    rows = [
        (
            table.layer,
            table.name,
            column.name,
            ordinal,
            column.dataType.simpleString(),
            *map(column.metadata.get, ("role", "aggregation", "comment")),
        )
        for table in PUBLISHED_TABLES
        for ordinal, column in enumerate(
            lake.spark.table(lake.name(table)).schema, start=1
        )
    ]
    return create_local_dataframe(
        lake.spark, StructType.fromDDL(_DATA_DICTIONARY_DDL), rows
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the six tables with the stored model attached, and list their columns."""
    lake = lake or Lakehouse.scratch(spark)
    refresh_from(lake, data_dir)
    attach_model(lake, load_model(read_input(spark, data_dir, SEMANTIC_FIELDS)))
    return describe_published_columns(lake)
