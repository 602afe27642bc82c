"""Which messages a live job has handled, one bit each, so that repeated and late ones are told apart for good.

Offsets are kept in bitmaps of 32,768 per topic partition. A block without gaps is stored as full, without its bitmap,
so what is stored grows with the gaps of a topic and not with its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.sinks import compaction, upserts
from tidewater.sources import tables

BLOCK = 32_768


def _bit(bitmap: Column, place: Column) -> Column:
    """Whether the bit at a place from 0 is set."""
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


class SeenMessages:
    """The messages handled by one job, stored in ``folder`` as an upsert log that is compacted from time to time."""

    def __init__(self, folder: str, merge_every: int = compaction.MERGE_EVERY) -> None:
        self.folder, self.merges = folder, compaction.Compaction(folder, merge_every)

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a micro-batch that neither it nor an earlier one has brought before, once each.

        They are marked as seen at once; a micro-batch that runs again gets the same ones.
        """
        session, partition, offset = batch.sparkSession, *schemas.MESSAGE_ID
        block, place = F.bitmap_bucket_number(offset), F.bitmap_bit_position(offset)
        new = batch.groupBy(partition, block.alias("block")).agg(F.bitmap_construct_agg(place).alias("bits"))
        known = session.createDataFrame([], f"{partition} int, block long, bits binary, full boolean")
        if batch_id > 0:
            messages = upserts.recent_messages(session, self.folder, before=batch_id)
            known = upserts.current_values(messages).select("key.*", "value.*")
        known = known.join(new.select(partition, "block"), [partition, "block"], "left_semi")
        both = new.unionByName(known.where("not full").select(partition, "block", "bits")).groupBy(partition, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
        both = both.join(known.where("full").select(partition, "block", "full"), [partition, "block"], "left")
        full = F.coalesce("full", F.bitmap_count("bits") == BLOCK)
        stored = both.select(partition, "block", F.when(~full, F.col("bits")).alias("bits"), full.alias("full"))
        upserts.publish_upserts(stored, self.folder, [partition, "block"], batch_id, ["bits", "full"])
        self.merges.after_batch(session, batch_id)
        before = known.withColumnsRenamed({"bits": "_bits", "full": "_full", "block": "_block"})
        rows = tables.dedupe_messages(batch).withColumn("_block", block)
        seen = F.coalesce("_full", F.lit(False)) | F.coalesce(_bit(F.col("_bits"), place), F.lit(False))
        return rows.join(before, [partition, "_block"], "left").where(~seen).select(*batch.columns)
