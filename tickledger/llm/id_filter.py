"""Telling documents apart by a list of ids without shuffling their texts.

A join with more ids than can be broadcast shuffles every text, even if few of
them are on the list. Here the ids set bits in a table of fixed size, which can
be broadcast whatever their number. Only documents whose bit is set, those on the
list and a few more, are left for the exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir

SLOTS = 1 << 24  # up to some millions of ids, few others share a bit with one; with many more the filter only loses its use


def split_by_ids(documents: DataFrame, ids: DataFrame, name: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The documents whose `name` may be in the column `name` of `ids`, and those for which it certainly is not.

    `ids` should be stored. Each row is in one of the two, null ids and repeated ones included.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def place(column) -> tuple:
        slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
        return F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")

    word, bit = place(ids[name])
    bits = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    bits = F.broadcast(bits.checkpoint())  # at most SLOTS / 64 rows
    word, bit = place(documents[name])
    held = (word == bits["word"]) & (F.getbit(bits["bits"], bit) == 1)
    return documents.join(bits, held, "left_semi"), documents.join(bits, held, "left_anti")
