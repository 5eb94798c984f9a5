"""What the text operators share: their input columns, stored intermediate tables and batches
of bounded size for the Python parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import new_workspace, remove_workspace

BATCH_BYTES = 4 << 20
# Rows per Arrow batch. Texts can be long, so batches are kept far below Spark's default.
ARROW_ROWS = "500"

# The folders of the tables stored on the way to the result that is being made, if they are to go.
_ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("tables on the way", default=None)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, named doc_id and text; a null text is empty.
    Further columns, whatever their names, never reach the operators."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back: later steps then neither
    repeat the work nor depend on the executors that did it."""
    path = new_workspace(df.sparkSession, name)
    if (on_the_way := _ON_THE_WAY.get()) is not None:
        on_the_way.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that `make` returns like `stored`, then remove those that `make` stored on the
    way, so that long jobs don't fill the disk with tables nobody reads again."""
    on_the_way: list[str] = []
    outer = _ON_THE_WAY.set(on_the_way)
    try:
        df = make()
    finally:
        _ON_THE_WAY.reset(outer)
    result = stored(df, name)
    for path in on_the_way:
        remove_workspace(df.sparkSession, path)
    return result


def not_broadcast(df: DataFrame) -> DataFrame:
    """`df` as one side of a join that sorts and shuffles both. Spark guesses the size of a stored table
    from its compressed files, and that of rows exploded from it likewise. So it would gather
    tables that grow with the corpus in the driver to broadcast them."""
    return df.hint("merge")


def by_bytes(batch: pa.RecordBatch, column: str = "text",
             most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `most` bytes; one longer text
    stands alone."""
    begin = size = 0
    for i, value in enumerate(batch.column(batch.schema.get_field_index(column))):
        length = value.as_buffer().size if value.is_valid else 0
        if i > begin and size + length > most:
            yield batch.slice(begin, i - begin)
            begin, size = i, 0
        size += length
    if batch.num_rows > begin:
        yield batch.slice(begin)


def map_batches(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict],
                column: str | None = "text") -> DataFrame:
    """Apply `work` to batches of bounded text size, or to whole batches if `column` is None. It
    returns arrays by column name."""
    from pyspark.sql.pandas.types import to_arrow_schema

    empty = df.sparkSession.createDataFrame([], schema).schema
    target = to_arrow_schema(empty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, column) if column else [batch]:
                out = work(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) if not isinstance(out[f.name], pa.Array)
                     else out[f.name].cast(f.type) for f in target], schema=target)

    return df.mapInArrow(run, empty)


def having_key(df: DataFrame, keys: DataFrame, name: str, most: int = 4_000_000) -> DataFrame:
    """The rows of `df` whose `name` is among the distinct numbers in `keys`. Up to `most` numbers
    are sent to the rows; more are joined by a shuffle."""
    small = keys.count() <= most
    return df.join(F.broadcast(keys) if small else keys, name, "left_semi")


def keep_rows(df: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows for which `keep` holds, with all their columns, without moving them. `df` has a
    column text."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                yield part.filter(pa.array(keep(part), pa.bool_()))

    return df.mapInArrow(run, df.schema)
