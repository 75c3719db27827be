"""ORC storage for token ids, sorted by `doc_id` in ascending order.

The ids are stored as integer lists, which ORC run-length encodes. Stripes are small so that
multiple tasks can read one file. Row indexes and Bloom filters on `doc_id` let readers skip
stripes and row groups that cannot contain the requested documents.

A store is a directory with the tables `tokens` and `shards`. The `shards` table has one row per
file and is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.llm.arrays import to_list_array
from haulcast.llm.tasks import Batches, Columns, map_batches, sliced, text_or_empty
from haulcast.llm.tokens import BATCH_BYTES, Vocabulary

_TOKEN_STORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "shard_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.list_(pa.int32()),
    }
)
_SHARDS_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, n_tokens long, shard_start long"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of file splits and data skipping."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # Format 0.12 uses the more compact RLEv2 encoding.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame, path: str, vocabulary: Vocabulary, layout: OrcLayout = OrcLayout()
) -> None:
    """Tokenize the full `text` of every row and write the ids to a new store at `path`.

    Null or empty text produces only the end-of-document id. No rows are dropped: duplicate
    `doc_id` values are ordered by text hash, and null ids sort first. Empty input produces an
    empty store. Texts are sorted before encoding, because the sort's range-partition sampling
    would otherwise encode them twice.
    """
    spark = docs.sparkSession
    get_encoder = vocabulary.encoder(spark)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in sliced(batches, BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
            tokens_written += len(ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    tokens = map_batches(
        texts.orderBy("doc_id", xxhash64("text")), encode_partition, _TOKEN_STORE_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).orc(f"{path}/tokens")

    # There is only one row per file, so an unpartitioned window is safe.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = (
        _stored(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn("shard_start", zeroifnull(F.sum("n_tokens").over(preceding_shards)))
    )
    shards.write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes and Bloom filters. The join avoids a
    shuffle by broadcasting the shard offsets, which take 12 bytes per file.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    start = (col("shard_start") + col("shard_offset")).alias("start")
    joined = _stored(spark, path).join(broadcast(shards), "shard")
    return joined.select("doc_id", start, "n_tokens", "ids")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_TOKEN_STORE_SCHEMA)).orc(
        f"{path}/tokens"
    )
