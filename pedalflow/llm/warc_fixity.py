"""Fixity audit of WARC replicas with Merkle trees.

Each record has a digest. The records of a file whose offsets fall in one range are hashed together
in order, ranges are hashed sixteen at a time, and so on up to one root a file. Replicas with equal
roots are equal. Where roots differ, only the ranges below a differing node are compared, down to the
records that are corrupt, missing or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.session import shared_dir

RECORDS_PER_FILE = 1000
# Bytes of a file that the lowest inner nodes cover, and children of the nodes above, both as powers of 2.
RANGE_BITS = 18
FANOUT_BITS = 4


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC/1.0 resource record as bytes; a null URL or payload is empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    digest = F.sha2(F.concat(F.coalesce(url, F.lit("")).cast("binary"), F.lit(b"\n"), body), 256)
    uuid = F.concat_ws("-", *[F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def pack_records(records: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Lay records out in WARC files of about ``records_per_file``: file, offset, record.

    ``records`` has record_key and record. The hash of the key and the record chooses the file.
    """
    files = 1 + records.count() // records_per_file
    placed = records.withColumn("file", F.pmod(F.xxhash64("record_key", "record"), F.lit(files)))
    before = Window.partitionBy("file").orderBy("record_key", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0))
    return placed.select("file", offset.alias("offset"), "record")


def fixity_tree(records: DataFrame) -> DataFrame:
    """The nodes of the Merkle tree of each file: file, level, place, digest.

    ``records`` has file, offset and record; a null record counts as empty. On level 0 a place is a
    record's offset, above it the number of a range. Repeated rows are hashed in order of their digest.
    """
    shared_dir(records.sparkSession)
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    level = records.select("file", F.col("offset").cast("bigint").alias("place"), digest.alias("digest")).checkpoint()
    nodes = level.select("file", F.lit(0).alias("level"), "place", "digest")
    last = level.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    height, bits = 0, RANGE_BITS
    while height == 0 or last > 0:
        height, last = height + 1, last >> bits
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))
        lines = F.transform(children, lambda c: F.concat_ws(" ", c["place"].cast("string"), c["digest"]))
        level = level.groupBy("file", F.shiftright("place", bits).alias("parent")).agg(
            F.sha2(F.array_join(lines, "\n"), 256).alias("digest")
        ).withColumnRenamed("parent", "place").checkpoint()
        nodes = nodes.unionByName(level.select("file", F.lit(height).alias("level"), "place", "digest"))
        bits = FANOUT_BITS
    return nodes


def _height(tree: DataFrame) -> int:
    return tree.agg(F.coalesce(F.max("level"), F.lit(1))).first()[0]


def _lifted(tree: DataFrame, height: int) -> DataFrame:
    """``tree`` with roots up to ``height``, as a longer replica has them: a root alone under its parent."""
    for level in range(_height(tree) + 1, height + 1):
        line = F.concat_ws(" ", F.lit("0"), F.col("digest"))
        above = tree.where(F.col("level") == level - 1).select("file", F.lit(level).alias("level"), F.lit(0).cast("bigint").alias("place"), F.sha2(line, 256).alias("digest"))
        tree = tree.unionByName(above)
    return tree


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ, from their ``fixity_tree``.

    Returns file, offset, status and both digests. status is corrupt, or missing or added where only
    the first or only the second replica has a record at that offset. Equal records at a moved offset
    are missing at one place and added at another.
    """
    height = max(_height(first), _height(second))
    trees = [_lifted(t, height) for t in (first, second)]
    differing = None
    for level in range(height, -1, -1):
        bits = RANGE_BITS if level == 0 else FANOUT_BITS
        sides = []
        for tree, digest in zip(trees, ("first_digest", "second_digest")):
            side = tree.where(F.col("level") == level).groupBy("file", "place").agg(F.array_join(F.sort_array(F.collect_list("digest")), " ").alias(digest))
            if differing is not None:
                parents = differing.select("file", F.col("place").alias("_parent"))
                side = side.withColumn("_parent", F.shiftright("place", bits)).join(parents, ["file", "_parent"], "left_semi").drop("_parent")
            sides.append(side)
        differing = sides[0].join(sides[1], ["file", "place"], "full").where(~F.col("first_digest").eqNullSafe(F.col("second_digest")))
        if level:
            differing = differing.checkpoint()
    status = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "added").otherwise("corrupt")
    return differing.select("file", F.col("place").alias("offset"), status.alias("status"), "first_digest", "second_digest")
