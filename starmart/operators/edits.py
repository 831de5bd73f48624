"""Similarity self-join for texts at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 64


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return the row pairs, as structs `lower` and `upper`, whose distinct, non-empty texts differ by one edit.

    An edit inserts, deletes or replaces one code point. Two texts differ by one edit if and only if they share
    the prefix and suffix around some position, where one has a character and the other has a different one or
    a gap. Joining on the hash of that prefix and suffix therefore yields only true pairs, apart from collisions,
    which the final Levenshtein check removes. The texts themselves are not shuffled with the join keys.
    """
    rows_by_id = df.select(F.xxhash64(text_col).alias("id"), F.struct("*").alias("row"))
    # Spark's size estimate ignores the explode, so it would generate the keys in too few tasks and broadcast them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = df.select(
        F.xxhash64(text_col).alias("id"), F.col(text_col).alias("text")
    ).repartition(num_partitions, "id")
    join_keys = _hash_edit_positions(texts).hint("merge")
    matches = (
        join_keys.toDF("a_id", "sides")
        .join(join_keys.toDF("b_id", "sides"), "sides")
        .filter("a_id < b_id")
    )
    candidates = matches.drop("sides").distinct()
    pairs = candidates.join(rows_by_id.toDF("a_id", "a"), "a_id").join(
        rows_by_id.toDF("b_id", "b"), "b_id"
    )
    in_order = f"a.{text_col} < b.{text_col}"
    return pairs.filter(
        F.levenshtein(f"a.{text_col}", f"b.{text_col}", 1) == 1
    ).selectExpr(f"IF({in_order}, a, b) AS lower", f"IF({in_order}, b, a) AS upper")


def _hash_edit_positions(texts: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around every character and gap (insertion point) of each text into `sides`.

    Rehashing both at every position would be quadratic in the text length, so the text outside a block is
    hashed once per block. A block of gaps is one character shorter, as it lacks the inserted character.
    """
    starts = texts.withColumn(
        "start", F.expr(f"explode(sequence(0, length(text), {BLOCK_SIZE}))")
    )
    blocks = starts.withColumn("gap", F.expr("explode(array(0, 1))")).selectExpr(
        "id",
        "gap",
        f"substr(text, start + 1, {BLOCK_SIZE} - gap) AS block",
        f"xxhash64(start, left(text, start), substr(text, start + {BLOCK_SIZE + 1} - gap)) AS outside",
    )
    offsets = blocks.filter("length(block) + gap > 0").selectExpr(
        "*", "explode(sequence(1, length(block) + gap)) AS at"
    )
    return offsets.selectExpr(
        "id",
        "xxhash64(outside, at, left(block, at - 1), substr(block, at + 1 - gap)) AS sides",
    )
