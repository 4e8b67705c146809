"""User code on DataFrames: row generators, resource-scoped batches, batched models.

These run Python on the executors, so use them only where a column expression
cannot do the work.  Each one works on Arrow batches, never row by row, and
keeps its resource (a client, a model) for the life of one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ship_package() -> None:
    """Pickle this package's functions and classes by value for Python workers.

    Executors then need no installed copy of the package to run the
    functions handed to ``mapInPandas``; an installed copy works as well.
    """
    import tramo
    from pyspark import cloudpickle

    if tramo.__name__ not in getattr(cloudpickle.cloudpickle, "_PICKLE_BY_VALUE_MODULES", set()):
        cloudpickle.register_pickle_by_value(tramo)


def resource_scoped_map(
    df: DataFrame,
    open_resource: Callable[[], Any],
    process: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
    close_resource: Callable[[Any], None] | None = None,
    start_batch: Callable[[Any], None] | None = None,
    finish_batch: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Run ``process(resource, batch)`` over every Arrow batch of every task.

    ``open_resource`` runs once per task before the first batch;
    ``close_resource`` runs once after the last batch, also when a batch
    fails.  ``start_batch`` / ``finish_batch`` run around each batch.  The
    output of ``process`` must match ``schema``.
    """

    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                if start_batch is not None:
                    start_batch(resource)
                out = process(resource, batch)
                if finish_batch is not None:
                    finish_batch(resource)
                yield out
        finally:
            if close_resource is not None:
                close_resource(resource)
            elif hasattr(resource, "close"):
                resource.close()

    return df.mapInPandas(run, schema)


def resource_scoped_arrow_map(
    df: DataFrame,
    open_resource: Callable[[], Any],
    process: Callable[[Any, Any], Any],
    schema: str,
) -> DataFrame:
    """Like :func:`resource_scoped_map`, on ``pyarrow.RecordBatch`` batches.

    Columns pass through Arrow unchanged, so nullable integers keep their
    exact values (a pandas batch would turn them into floats).
    """
    ship_package()

    def run(batches):
        resource = open_resource()
        try:
            for batch in batches:
                yield process(resource, batch)
        finally:
            if hasattr(resource, "close"):
                resource.close()

    return df.mapInArrow(run, schema)


class BatchSizeError(RuntimeError):
    """A model returned a different number of results than inputs."""


def batched_inference(
    df: DataFrame,
    load_model: Callable[[], Callable[[list], list]],
    input_col: str,
    output_col: str,
    output_type: str,
    batch_size: int = 32,
) -> DataFrame:
    """Add ``output_col`` = model(input) for every row, calling the model in batches.

    ``load_model()`` runs once per task and returns a callable that maps a
    list of at most ``batch_size`` inputs to a list of as many outputs, in the
    same order.  A different count fails the task.  Null inputs never reach the
    model; their output is null.  All other columns pass
    through unchanged, so results stay paired with their rows.  Filter before
    calling: the optimizer cannot push filters through Python code.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    schema = ", ".join(fields + [f"`{output_col}` {output_type}"])
    arrow_type = to_arrow_type(_parse_datatype_string(output_type))

    def process(model, batch):
        column = batch.column(input_col).to_pylist()
        given = [i for i, value in enumerate(column) if value is not None]
        results: list = [None] * len(column)
        for i in range(0, len(given), batch_size):
            rows = given[i : i + batch_size]
            chunk = [column[row] for row in rows]
            got = list(model(chunk))
            if len(got) != len(chunk):
                raise BatchSizeError(f"model returned {len(got)} results for {len(chunk)} inputs")
            for row, result in zip(rows, got):
                results[row] = result
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(results, type=arrow_type)],
            names=[*batch.schema.names, output_col],
        )

    return resource_scoped_arrow_map(df, load_model, process, schema)


def generate_rows(df: DataFrame, udtf_class: type, *arg_cols: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row generator: a Python UDTF applied to each row in a lateral join.

    ``udtf_class`` is a class decorated with :func:`pyspark.sql.functions.udtf`
    whose ``eval`` yields zero or more output rows per input.  ``keep`` names
    input columns repeated on every output row.
    """
    ship_package()
    name = f"tramo_udtf_{abs(hash(udtf_class)) % 10**9}"
    spark = df.sparkSession
    spark.udtf.register(name, udtf_class)
    view = f"{name}_input"
    df.createOrReplaceTempView(view)
    kept = ", ".join(f"i.`{c}`" for c in keep)
    args = ", ".join(f"i.`{c}`" for c in arg_cols)
    select = f"{kept}, g.*" if kept else "g.*"
    return spark.sql(f"SELECT {select} FROM {view} AS i, LATERAL {name}({args}) AS g")


def generate_from_groups(
    df: DataFrame,
    generate: Callable[[list], Iterable[tuple]],
    schema: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Row generator over groups: ``generate(rows)`` gets one group at a time, in order.

    It returns any number of rows of ``schema``; they need not hold the group's
    columns.  Spark shuffles and sorts the groups and hands one after the other to a
    table function, so a task holds a single group in memory.
    """
    ship_package()

    class Groups:
        def __init__(self) -> None:
            self.rows: list = []

        def eval(self, row) -> None:
            self.rows.append(row)

        def terminate(self) -> Iterator[tuple]:
            yield from generate(self.rows)

    table = df.asTable().partitionBy(*group_by).orderBy(*order_by)
    return F.udtf(Groups, returnType=schema)(table)
