"""Reading tables, keeping intermediate ones and naming documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.session import run_dir, share_code

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder; executors also get what its operators run on it."""
    share_code(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    Later branches read the written rows, so a lost executor doesn't make the
    work before them run again.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def doc_key(text: str = "text") -> Column:
    """What tells documents apart: the id, then a hash of the text.

    Rows that repeat both are one document. A null id or text is a value like
    any other here, also as a join key.
    """
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64(F.col(text)).alias("hash"))


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keyed(docs: DataFrame) -> DataFrame:
    """Each row whole, in a struct ``row``, beside its ``key``: no added column can clash with the table's own."""
    return docs.select(F.struct("*").alias("row"), doc_key().alias("key"))
