"""Pack tokenized documents into training sequences of a fixed length.

Documents go into sequences whole; only one that is longer than a sequence is cut.
Packing proceeds in rounds of best fit. Each round takes the longest documents
left, down to half the length of the longest. It sorts them by length together
with the gaps of all sequences, and sweeps from large to small: a document takes
the smallest gap passed so far that is still free. Like brackets, a gap opens and
a document closes, so the partner of a document is the last gap at its own depth.
Depths are running sums, which each part of the sorted rows computes for itself
and then shifts by the totals of the parts before it; no task sees all rows.

Of one length, all gaps come before all documents. So a depth holds at most two
rows per length, however many documents have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.llm.encoding import SPLIT
from txnguard.llm.wordarrays import map_texts, small_batches
from txnguard.session import scratch_path


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, end_id: int = 0,
                  text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The tokens of every row of ``docs``, followed by ``end_id``, in pieces of at most ``capacity``.

    A document that fits is one piece. A longer one is cut so that all pieces but the first are
    full. Columns: ``document`` (a struct of the columns ``keep``, or all), ``piece`` from 0,
    ``start`` (the document's tokens before the piece), ``length`` and ``token_ids`` (unsigned
    32-bit integers in little-endian order). A null or empty text has only the end.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in small_batches(batches, "text", 1 << 20):
            rows, numbers, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array([*bpe.encode_ordinary(text or ""), end_id], np.uint32)
                edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.record_batch([batch.column("document").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                                   pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], ["document", "piece", "start", "length", "token_ids"])

    return map_texts(docs, cut, "piece int, start long, length long, token_ids binary", text_col, keep)


def _depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of one part of the sorted table, and give each its depth within the part."""
    part, place, depth = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        document = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
        after = depth + np.cumsum(np.where(document, -1, 1))
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(after), part, np.int32)), pa.array(place + np.arange(len(after))),
                               pa.array(after + document)], [*batch.schema.names, "part", "place", "depth"])
        place, depth = place + len(after), int(after[-1]) if len(after) else depth


def _best_fit(pieces: DataFrame, gaps: DataFrame, path: str) -> DataFrame:
    """(id, size, sequence_id) of each piece: the smallest gap that holds it and that no other piece takes, or null.

    ``pieces`` has (id, size), ``gaps`` has (sequence_id, size).
    """
    spark = pieces.sparkSession
    both = pieces.select("size", "id", F.lit(None).cast("long").alias("sequence_id")).union(
        gaps.select("size", F.lit(None).cast("long"), "sequence_id"))
    order = [F.col("size").desc(), F.col("id").asc_nulls_first(), F.col("sequence_id")]
    (both.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_depths, "size long, id long, sequence_id long, part int, place long, depth long")
     .write.parquet(f"{path}/sorted"))
    swept = spark.read.parquet(f"{path}/sorted")
    # One row per part, so it can be broadcast: its gaps less its documents, added up over the parts before it.
    rise = F.sum(F.when(F.col("id").isNull(), 1).otherwise(-1))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (swept.groupBy("part").agg(rise.alias("rise"))
              .select("part", F.coalesce(F.sum("rise").over(earlier), F.lit(0)).alias("before")))
    level = Window.partitionBy(F.col("depth") + F.col("before")).orderBy("part", "place")
    (swept.join(F.broadcast(shifts), "part").withColumn("sequence_id", F.lag("sequence_id").over(level))
     .where("id is not null").select("id", "size", "sequence_id").write.parquet(f"{path}/matched"))
    return spark.read.parquet(f"{path}/matched")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept, so it may carry
    the tokens or only what is needed later. The pieces of a sequence follow each other without a
    gap. Repeated rows are packed each; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    root = scratch_path(spark, "packing")
    pieces.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{root}/pieces")
    written = spark.read.parquet(f"{root}/pieces")
    sized = written.select("id", F.col("length").cast("long").alias("size"))
    # Lengths with their numbers of pieces: one row per length, so ``capacity`` rows at most.
    waiting = dict(sized.groupBy("size").count().collect())
    if any(not 1 <= size <= capacity for size in waiting):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    left = sized.limit(0)  # pieces that found no gap in an earlier round
    unplaced: dict[int, int] = {}
    gaps, free, opened = spark.createDataFrame([], "sequence_id long, size long"), {}, 0
    above, step, placed = capacity + 1, 0, []
    while waiting or unplaced:
        longest, largest = max([*waiting, *unplaced]), max(free, default=0)
        if longest > largest:
            # Pieces that fit nowhere need new sequences, as many as their tokens fill at least.
            tokens = sum(size * n for sizes in (waiting, unplaced) for size, n in sizes.items() if size > largest)
            new = -(-tokens // capacity)
            gaps = gaps.union(spark.range(opened, opened + new).select("id", F.lit(capacity).cast("long")))
            free[capacity], opened = new, opened + new
        down_to = (longest + 1) // 2 if longest > capacity // 16 else 1  # short pieces fit almost anywhere
        now = left.union(sized.where((F.col("size") >= down_to) & (F.col("size") < above)))
        n_now = sum(unplaced.values()) + sum(n for size, n in waiting.items() if size >= down_to)
        waiting = {size: n for size, n in waiting.items() if size < down_to}
        above = min(above, down_to)
        # A gap that holds several of the longest pieces is offered several times, but not more often than needed.
        most = 1 + n_now // sum(n for size, n in free.items() if size >= longest)
        times = F.least(F.greatest(F.expr(f"size div {longest}"), F.lit(1)), F.lit(most))
        offered = gaps.where(F.col("size") >= down_to).withColumn("time", F.explode(F.sequence(F.lit(1), times)))
        matched = _best_fit(now, offered, f"{root}/{step}")
        fits = matched.where("sequence_id is not null")
        placed.append(f"{root}/{step}/matched")
        (gaps.union(fits.select("sequence_id", -F.col("size"))).groupBy("sequence_id").agg(F.sum("size").alias("size"))
         .where("size > 0").write.parquet(f"{root}/{step}/gaps"))
        gaps = spark.read.parquet(f"{root}/{step}/gaps")
        free = dict(gaps.groupBy("size").count().collect())
        left = matched.where("sequence_id is null").select("id", "size")
        unplaced = dict(left.groupBy("size").count().collect())
        step += 1

    schema = "id long, size long, sequence_id long"
    found = spark.read.schema(schema).parquet(*placed) if placed else spark.createDataFrame([], schema)
    # A sequence has at most ``capacity`` pieces.
    before = Window.partitionBy("sequence_id").orderBy(F.col("size").desc(), "id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (found.where("sequence_id is not null")
               .select("id", "sequence_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    return written.join(offsets, "id").drop("id")
