"""Token counts of documents in flat token files.

A token file is one unbroken run of identifiers, with an end-of-document
identifier after each document and no index.  It is stored as blocks of equal
length, which cut documents anywhere.  Each block is searched for separators on
its own.  A prefix scan over the blocks' small summaries then tells how many
documents came before a block and where its first one began, which gives the
lengths of documents that cross one or many block borders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens.llm.batches import broadcast_text, keep, map_batches, small_batches
from growthlens.llm.bpe import Encoder, vocabulary_strings
from growthlens.session import output_dir

SEPARATOR = "<|endoftext|>"
BLOCK_TOKENS = 1 << 19
TOKEN = np.dtype("<u2")


def token_blocks(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as token files, one for each partition.

    Each row is a block: file, block_no, tokens (little-endian unsigned 16-bit
    integers), and doc_ids, the list of documents handed over with it.  That
    list names documents in file order; it says nothing of where they lie.
    """
    shared = broadcast_text(docs.sparkSession, vocabulary)
    if len(vocabulary_strings(shared.value)) > np.iinfo(TOKEN).max + 1:
        raise ValueError(f"Token files hold identifiers of {TOKEN.itemsize * 8} bits, and {vocabulary} has more entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, file, number = Encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([coder.special[SEPARATOR]], TOKEN).tobytes()
        waiting, names, size = [], [], BLOCK_TOKENS * TOKEN.itemsize

        def block(tokens: bytes, ids: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "file": pa.array([file], pa.int32()), "block_no": pa.array([number], pa.int64()),
                "tokens": pa.array([tokens], pa.binary()), "doc_ids": pa.array([ids], pa.list_(pa.int64()))})

        held = 0
        for frame in small_batches(batches):
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = np.frombuffer(coder.encode(text or "", specials=False), "<u4").astype(TOKEN).tobytes() + end
                waiting.append(ids)
                names.append(None if pd.isna(doc_id) else int(doc_id))
                held += len(ids)
                if held >= size:
                    run_of = b"".join(waiting)
                    for start in range(0, held - size + 1, size):
                        yield block(run_of[start:start + size], names)
                        number, names = number + 1, []
                    waiting = [run_of[held - held % size:]]
                    held %= size
        if held or names:
            yield block(b"".join(waiting), names)

    return docs.select(docs["doc_id"].cast("bigint"), "text").mapInArrow(
        run, "file int, block_no bigint, tokens binary, doc_ids array<bigint>")


def count_tokens(blocks: DataFrame, separator: int) -> DataFrame:
    """file, ordinal (from 0) and n_tokens of every document in token files (file, block_no, tokens).

    Documents without tokens count 0.  Tokens after a file's last separator are
    a document of their own.
    """
    def make():
        def scan(frame: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for file, number, tokens in zip(frame["file"], frame["block_no"], frame["tokens"]):
                values = np.frombuffer(tokens, TOKEN)
                ends = np.flatnonzero(values == separator)
                first, last = (ends[0], ends[-1]) if len(ends) else (-1, -1)
                rows.append((file, number, len(values), first, last, np.diff(ends) - 1))
            return pd.DataFrame(rows, columns=["file", "block_no", "size", "first", "last", "inner"])
        return scan

    found = keep(map_batches(blocks.select("file", "block_no", "tokens"), make,
                             "file int, block_no bigint, size bigint, first bigint, last bigint, inner array<bigint>"))
    order = W.partitionBy("file").orderBy("block_no")
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    ends = F.when(F.col("last") >= 0, F.size("inner") + 1).otherwise(0)
    light = found.select("file", "block_no", "size", "first", "last", ends.alias("ends"))
    light = light.withColumn("at", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    light = light.withColumn("open", F.when(F.col("last") >= 0, F.col("at") + F.col("last") + 1))
    begun = F.coalesce(F.max("open").over(earlier), F.lit(0))
    light = light.withColumn("ordinal", F.coalesce(F.sum("ends").over(earlier), F.lit(0))).withColumn("begun", begun)
    crossing = light.where("last >= 0").select("file", "ordinal", (F.col("at") + F.col("first") - F.col("begun")).alias("n_tokens"))
    inside = (found.where(F.size("inner") > 0).join(light.select("file", "block_no", "ordinal"), ["file", "block_no"])
              .select("file", "ordinal", F.posexplode("inner"))
              .select("file", (F.col("ordinal") + F.col("pos") + 1).alias("ordinal"), F.col("col").alias("n_tokens")))
    rest = (light.groupBy("file").agg(F.sum("ends").alias("ordinal"),
                                      (F.sum("size") - F.coalesce(F.max("open"), F.lit(0))).alias("n_tokens")).where("n_tokens > 0"))
    return crossing.unionByName(inside).unionByName(rest)


def document_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write ``docs`` as token files into a folder of this run, scan them, and return doc_id and n_tokens.

    One row per row of ``docs``; null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    path = output_dir(spark, "tokens", uuid.uuid4().hex)
    token_blocks(docs, vocabulary).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    separator = Encoder(broadcast_text(spark, vocabulary).value).special[SEPARATOR]
    order = W.partitionBy("file").orderBy("block_no").rowsBetween(W.unboundedPreceding, -1)
    lists = blocks.select("file", "block_no", "doc_ids")
    starts = lists.select("file", "block_no", F.coalesce(F.sum(F.size("doc_ids")).over(order), F.lit(0)).alias("before"))
    names = (lists.join(starts, ["file", "block_no"]).select("file", "before", F.posexplode("doc_ids"))
             .select("file", (F.col("before") + F.col("pos")).alias("ordinal"), F.col("col").alias("doc_id")))
    return names.join(count_tokens(blocks, separator), ["file", "ordinal"]).select("doc_id", "n_tokens")
