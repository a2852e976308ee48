"""Word lists fetched as text: splitting into ordered tokens.

A fetched list is one string.  Tokens are the pieces between single spaces
(a newline does not separate, and empty pieces count), numbered from 0 in
text order, so that dictionary ids can follow the order of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry.functions.text import has_cyrillic_letter, strip_token


def split_tokens(lists: DataFrame, body: str = "body", keys: tuple[str, ...] = ("list_id",)) -> DataFrame:
    """(keys..., pos, token): every single-space separated piece of ``body``."""
    return lists.select(*keys, F.posexplode(F.split(F.col(body), " ", -1)).alias("pos", "token"))


def name_tokens(lists: DataFrame, body: str = "body", keys: tuple[str, ...] = ("list_id",)) -> DataFrame:
    """Tokens holding a Cyrillic letter, with the trimmed ``word``."""
    tokens = split_tokens(lists, body, keys)
    return tokens.where(has_cyrillic_letter("token")).withColumn("word", strip_token("token"))


def _scan_pieces(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The tokens of raw text files, and one row for each piece of a file.

    Splitting happens in the scan (``lineSep`` is a single space), so even a
    one-line file is read in pieces by many tasks.  A token knows its ``file``,
    its ``piece`` (the offset where that starts) and its ``row``, which ascends in
    the piece.  A piece knows how many tokens of the file come before it and the
    nearest tokens with text before and after it."""
    tokens = spark.read.text(path, lineSep=" ").select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        strip_token("value").alias("word"),
    )
    word = F.when(F.col("word") != "", F.struct("row", "word"))
    pieces = tokens.groupBy("file", "piece").agg(
        F.count("*").alias("n"), F.min("row").alias("first_row"), F.min(word)["word"].alias("first"), F.max(word)["word"].alias("last")
    )
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "file",
        "piece",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row")).alias("shift"),
        F.last("last", ignorenulls=True).over(earlier).alias("word_before"),
        F.last("first", ignorenulls=True).over(later).alias("word_after"),
    )
    return tokens, pieces


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw word-list files as (file, pos, token) in file order, however
    the files are divided for reading."""
    tokens, pieces = _scan_pieces(spark, path)
    return tokens.join(pieces, ["file", "piece"]).select("file", (F.col("row") + F.col("shift")).alias("pos"), F.col("value").alias("token"))


def read_surname_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Entries ``rank surname frequency`` of raw text files, one list each in a
    folder ``list_id=<number>``.

    Every token with a Cyrillic letter is a surname.  Its rank is the nearest token
    with text before it, if that is a number of up to nine digits; its frequency is
    the nearest one after it, if that is a decimal number with a comma.  Positions
    and neighbours don't depend on how the files are divided for reading."""
    tokens, pieces = _scan_pieces(spark, path)
    order = Window.partitionBy("file", "piece").orderBy("row")
    words = tokens.where("word != ''").select(
        "*", F.lag("word").over(order).alias("before"), F.lead("word").over(order).alias("after")
    )
    words = words.where(has_cyrillic_letter("word")).join(pieces, ["file", "piece"])
    before, after = F.coalesce("before", "word_before"), F.coalesce("after", "word_after")
    return words.select(
        F.col("list_id").cast("long"),
        (F.col("row") + F.col("shift")).cast("int").alias("pos"),
        F.col("word").alias("surname"),
        F.when(before.rlike("^[0-9]{1,9}$"), before).cast("int").alias("rank"),
        F.when(after.rlike("^[0-9]+,[0-9]+$"), F.replace(after, F.lit(","), F.lit("."))).cast("double").alias("frequency"),
    )
