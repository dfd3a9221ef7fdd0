"""Apply lightweight Python decoders to columns in formats that Spark cannot read natively."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ordermart

# Pickle decoders by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(ordermart)


def decode_columns(
    df: DataFrame, input_cols: list[str], decode: Callable[..., tuple], output_ddl: str
) -> DataFrame:
    """Replace `input_cols` with the fields of the tuple `decode` returns, using Arrow batches."""
    output_schema = StructType.fromDDL(output_ddl)
    output_type = to_arrow_type(output_schema)
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType(passthrough_fields + output_schema.fields)
    names = schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = map(
                decode, *(batch.column(name).to_pylist() for name in input_cols)
            )
            columns = pa.array(list(decoded), output_type).flatten()
            yield pa.RecordBatch.from_arrays(
                batch.drop_columns(input_cols).columns + columns, names
            )

    return df.mapInArrow(decode_batches, schema)


def decode_to_struct(
    column: Column, decode: Callable[[object], tuple], output_ddl: str
) -> Column:
    """Decode each value into a struct with an Arrow UDF. No other column leaves the JVM."""
    output_schema = StructType.fromDDL(output_ddl)
    output_type = to_arrow_type(output_schema)

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(decode, values.to_pylist()), output_type)

    return F.arrow_udf(decode_batch, output_schema).asNondeterministic()(column)
