"""Fixed-size tables of bits that say which keys may matter to a later scan.

The size never depends on the corpus.  A key whose bit is clear is certainly
not in the set; a set bit may be shared, and costs a later exact step some
extra rows, never a wrong result.  A corpus that fills the table gets the
same result with a scan that rules out less.

``bit_table`` serves scans in Python, ``with_membership`` column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.steps import gather

TABLE_BITS = 27  # 2^27 bits: 16 MB
COLUMN_BITS = 1 << 23  # at most 131,072 rows of 64 bits each


def bit_table(keys: DataFrame, bits: int = TABLE_BITS) -> Broadcast:
    """Set the bit of every value of the long column ``key``, and broadcast the table.

    Partitions merge their keys into 64-bit words first, so at most
    2^(bits - 6) words are gathered.
    """
    slot = F.shiftrightunsigned(F.col("key"), 64 - bits)
    words = gather(keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
                   .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")))
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the table."""
    slot = keys >> np.uint64(64 - (int(len(table)).bit_length() - 1 + 6))
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(COLUMN_BITS))


def with_membership(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: whether the column ``key`` may be among ``keys`` (one column).

    The table is broadcast, so ``rows`` stay where they are.  Null is never
    among the keys.
    """
    word, bits = f"{name}__word", f"{name}__bits"
    table = (keys.toDF("key").where("key IS NOT NULL").select(_slot(F.col("key")).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias(word))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias(bits)))
    joined = rows.join(F.broadcast(table), F.shiftright(_slot(F.col(key)), 6) == F.col(word), "left")
    found = F.getbit(F.col(bits), F.pmod(_slot(F.col(key)), F.lit(64)).cast("int")) == 1
    return (joined.withColumn(name, F.col(key).isNotNull() & F.coalesce(found, F.lit(False))).drop(word, bits))
