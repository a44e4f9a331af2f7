"""Exact deduplication of documents as a stateful stream.

Documents land in a content store on shared storage, each with a locator; those
that lie in files already can stay there, and the store names their places. A
streaming aggregation without expiry then keeps one state row per distinct
text, on disk in the state store: the text's digest, the smallest document id
and that document's locator. When more than one document has a digest, their
texts are read back through the locators and compared in full before any of
them counts as a copy.

Texts are equal when they are the same after every run of white space is
replaced by one space. The state grows with the number of distinct texts, not
with their length; partial counts are made before the shuffle, so a text that
a third of all documents repeat loads no task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.small import small_side
from txnguard.session import configure, scratch_path


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def in_files(docs: DataFrame) -> DataFrame | None:
    """``docs`` as struct ``document`` with its file and row as ``locator``, or None if they aren't read from Parquet files."""
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select(F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias("locator"),
                           F.struct("*").alias("document"))
    except AnalysisException:
        return None


def store_documents(docs: DataFrame, path: str, id_col: str, text_col: str, placed: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Write locator, id and digest of each document to ``path``. Returns them, and the documents by locator.

    Documents that are not ``placed`` in files of their own are written too.
    """
    rows = placed if placed is not None else docs.select(F.monotonically_increasing_id().alias("locator"), F.struct("*").alias("document"))
    field = F.col("document").getField
    (rows.select("locator", field(id_col).alias("id"),
                 F.sha2(normalised(field(text_col)).cast("binary"), 256).alias("digest"),
                 *(["document"] if placed is None else []))
     .write.parquet(path))
    store = docs.sparkSession.read.parquet(path)
    return store, store if placed is None else placed


def stream_first_copies(store: DataFrame, path: str, checkpoint: str, state: str,
                        max_files: int | None = None) -> DataFrame:
    """Stream the store at ``path`` through keyed state: per digest the first document and the number of rows."""
    spark = store.sparkSession
    reader = spark.readStream.schema(store.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Null ids come last, and among equal ids the locator decides.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "locator")).alias("first")
    keyed = reader.parquet(path).groupBy("digest").agg(first, F.count(F.lit(1)).alias("rows"))

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    query = (keyed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(keep).trigger(availableNow=True).start())
    query.awaitTermination()
    # Every batch writes the digests it touched; the first document only gets
    # smaller and the count only grows, so the last state is their min and max.
    written = spark.read.schema(keyed.schema).parquet(f"{state}/batch_id=*")
    return written.groupBy("digest").agg(F.min("first").alias("first"), F.max("rows").alias("rows"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_files: int | None = None, placed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Find the copies among ``docs``: a decision for each row, and the documents.

    The decisions have the columns locator, id, digest, keep_id, group_size
    and kept; the documents are the rows of ``docs`` as struct ``document``, each
    under its locator. ``placed`` is the result of ``in_files``, if they can stay where they are.

    Of equal texts the row with the smallest id is kept; null ids come last,
    and of rows with one id exactly one is kept. Null texts count as empty and
    are copies of each other. A document whose digest matches but whose text
    does not is no copy: it is kept, as a group of its own. An empty table
    gives an empty result.
    """
    spark = configure(docs.sparkSession)
    # One state store per shuffle partition would reserve megabytes for its logs.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    root = scratch_path(spark, "copies")
    store, documents = store_documents(docs, f"{root}/store", id_col, text_col, placed)
    if store.isEmpty():
        firsts = store.select("digest", F.struct(F.lit(False).alias("no_id"), "id", "locator").alias("first"),
                              F.lit(1).cast("long").alias("rows"))
    else:
        firsts = stream_first_copies(store, f"{root}/store", f"{root}/checkpoint", f"{root}/state", max_files)
    marked = (store.select("locator", "id", "digest").join(firsts, "digest")
              .select("locator", "id", "digest", "rows", F.col("first.id").alias("first_id"),
                      F.col("first.locator").alias("first_locator")))
    # Only groups of two or more have texts to compare. They are written once:
    # the copies and the document they are held against both come from there.
    text = normalised(F.col(f"document.`{text_col}`")).alias("text")
    (documents.select("locator", text).join(small_side(marked.where("rows > 1").select("locator", "first_locator")), "locator")
     .write.parquet(f"{root}/hits"))
    hits = spark.read.parquet(f"{root}/hits")
    held = hits.where("locator = first_locator").select("first_locator", F.col("text").alias("first_text"))
    checked = (hits.join(held, "first_locator")
               .select("locator", (F.col("text") == F.col("first_text")).alias("same")))
    same = F.coalesce("same", F.lit(True))
    decided = (marked.join(checked, "locator", "left")
               .select("locator", "id", "digest",
                       F.when(same, F.col("first_id")).otherwise(F.col("id")).alias("keep_id"),
                       F.when(same, F.col("rows")).otherwise(1).cast("long").alias("group_size"),
                       (~same | (F.col("locator") == F.col("first_locator"))).alias("kept")))
    return decided, documents


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", in_place: bool = False) -> DataFrame:
    """The documents without later copies, with the columns of ``docs``.

    If ``docs`` come from Parquet files, each row at most once, ``in_place`` saves a copy of them.
    """
    decided, documents = find_copies(docs, id_col, text_col, placed=in_files(docs) if in_place else None)
    # If the copies are few, their locators go to the documents instead of the other way round.
    dropped = small_side(decided.where("not kept").select("locator"))
    return documents.join(dropped, "locator", "left_anti").select("document.*")
