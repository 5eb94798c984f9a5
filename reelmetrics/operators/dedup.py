"""Keep-one-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Winner order for raw envelopes of one (execution_date, media_id): newest parsed
# ingestion time first (unreadable times lowest), then the later write, then the greater
# object key and line number, so the choice never depends on listing order.
def latest_envelope_order() -> list[Column]:
    return [
        F.col("ingestion_ts").desc_nulls_last(),
        F.col("last_modified").desc(),
        F.col("object_key").desc(),
        F.col("line_number").desc(),
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under `order`.

    Planned as a shuffle on the keys with a window group limit of one; Spark also applies
    the limit before the shuffle, so a key with very many copies sends at most one row per
    input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_raw_per_key(envelopes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One envelope per (execution_date, media_id): the newest ingestion wins.

    Planned as a grouped max_by over the whole envelope, ordered by (ingestion_ts,
    last_modified, object_key, line_number); a null ingestion time compares lowest. The
    partial aggregate runs before the shuffle, so a key with very many copies sends one row
    per input partition. Because every column is carried through one aggregate, the
    dimension and the fact derived from it share one shuffle (Spark reuses the exchange),
    and the raw zone is parsed once for both. Identical repeats of an object produce
    identical rows, so the result does not depend on whether the listing was de-duplicated.

    `columns` names the ones to return next to the keys (default: all); no others are shuffled.
    """
    keys = ["execution_date", "media_id"]
    returned = envelopes.columns if columns is None else list(dict.fromkeys([*keys, *columns]))
    rest = [c for c in returned if c not in keys]
    order = F.struct(*[F.col(c) for c in ("ingestion_ts", "last_modified", "object_key",
                                          "line_number")])
    won = envelopes.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_won"))
    return won.select(*[F.col(c) if c in keys else F.col("_won." + c).alias(c)
                        for c in returned])
