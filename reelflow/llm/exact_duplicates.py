"""Exact duplicates among documents, found without sending a large group of copies to one task.

Copies are combined in three steps, and each one compares whole texts, so that equal
digests alone never make two documents copies:

1. every task combines the copies it reads itself;
2. the rest meet by digest, where a frequent digest is dealt out over several salts;
3. what each salt has kept of a frequent digest is combined once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.groups import staged

#: A digest is frequent if more than one row in so many has it.  There can't be more
#: frequent digests than this number, which bounds the table of them that is broadcast.
FREQUENT_SHARE = 10_000


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``key``, ``keep_<key>``, ``group_size``, ``kept`` and ``text_digest`` for every document.

    Documents are copies if their texts are equal once runs of white space count as one
    space; a null text is an empty one.  Of copies the row with the smallest key is kept.
    Keys may repeat: rows that repeat both the kept key and its text are kept alike.  A
    null key is kept only if all of its copies have null keys.  An empty table gives no
    rows, and columns other than the two named are not read.
    """
    source = docs.select(docs[key].alias("_key"), normalized(docs[text]).alias("_text")).withColumn("_digest", digest(F.col("_text")))
    rows = staged(source.select("_key", "_digest"), "digests")
    share = max(rows.count() / FREQUENT_SHARE, 1)
    counts = rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
    frequent = staged(counts.select("_digest", F.ceil(F.col("_rows") / share).alias("_salts")), "frequent")

    def salted(df: DataFrame) -> DataFrame:
        """Rows with a salt if their digest is frequent, and -1 otherwise."""
        salt = F.coalesce(F.pmod(F.xxhash64("_key"), F.col("_salts")), F.lit(-1))
        return df.join(F.broadcast(frequent), "_digest", "left").withColumn("_salt", salt).drop("_salts")

    # Spark combines equal (digest, salt, text) rows in each task, and then across tasks.
    met = salted(source).groupBy("_digest", "_salt", "_text").agg(F.min("_key").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    # Only frequent digests meet again, so only their texts are still needed.
    winners = staged(met.withColumn("_text", F.when(F.col("_salt") >= 0, F.col("_text"))), "winners")
    rare, salts = winners.where("_salt < 0").drop("_text"), winners.where("_salt >= 0")
    same = Window.partitionBy("_digest", "_text")
    whole = salts.withColumn("_keep", F.min("_keep").over(same)).withColumn("_size", F.sum("_size").over(same))

    shared = rare.groupBy("_digest").count().where("count > 1").select("_digest")
    shared = staged(shared.union(whole.groupBy("_digest").agg(F.count_distinct("_text").alias("n")).where("n > 1").select("_digest")), "shared-digests")
    groups = rare.union(whole.drop("_text"))
    if shared.isEmpty():
        found = salted(rows).join(groups, ["_digest", "_salt"])
    else:  # different texts with one digest: their rows find their group by the text itself
        by_text = source.join(shared, "_digest", "left_semi")
        sizes = by_text.groupBy("_digest", "_text").agg(F.min("_key").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        found = salted(rows).join(groups.join(shared, "_digest", "left_anti"), ["_digest", "_salt"]).drop("_salt")
        found = found.unionByName(by_text.join(sizes, ["_digest", "_text"]).drop("_text"))
    return found.select(
        F.col("_key").alias(key),
        F.col("_keep").alias(f"keep_{key}"),
        F.col("_size").alias("group_size"),
        F.col("_key").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("text_digest"),
    )
