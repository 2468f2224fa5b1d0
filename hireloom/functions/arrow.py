"""The bridge to Python for the few steps SQL cannot state, such as walking HTML or JSON of any depth."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

import hireloom

# The helpers travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(hireloom)


def apply_row_udf(
    function: Callable, result_type: str, *arguments: str, is_pure: bool = True
) -> Column:
    """Apply ``function`` to the values of the SQL ``arguments``, exchanged in Arrow batches.

    Unless ``is_pure``, Spark is told not to repeat or move the call while optimising.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    udf = F.arrow_udf(apply, data_type)
    return (udf if is_pure else udf.asNondeterministic())(*map(F.expr, arguments))


def apply_distinct_udf(function: Callable, result_type: str, argument: str) -> Column:
    """``per_row`` for a column with many repeats: ``function`` sees each value of a batch only once."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(column: pa.Array) -> pa.Array:
        coded = column.dictionary_encode(null_encoding="encode")
        return pa.array(
            list(map(function, coded.dictionary.to_pylist())), arrow_type
        ).take(coded.indices)

    apply.__name__ = f"distinct_{function.__name__}"
    return F.arrow_udf(apply, data_type)(F.expr(argument))


def map_arrow_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Turn each Arrow batch of ``rows`` into any number of batches of ``schema``."""
    return map_arrow_partitions(
        rows,
        lambda batches: (result for batch in batches for result in function(batch)),
        schema,
    )


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Turn the Arrow batches of each partition of ``rows``, in order, into batches of ``schema``."""
    return rows.mapInArrow(function, schema)
