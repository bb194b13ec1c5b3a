"""Fixity audit of web archives: are two replicas of WARC files still the same?

Every record is hashed; ranges of offsets are hashed from their records in order,
larger ranges from sixteen smaller ones, and a file's root from its largest ranges.
Two replicas are compared by root. Only where hashes differ does the audit go down,
level by level, until it names the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.llm.sharing import stored

#: Bytes of the smallest range; levels of ranges, each sixteen times as large as the one below.
RANGE_BYTES, LEVELS, FAN = 1 << 18, 3, 16


def warc_records(pages: DataFrame, file: Column, url: str = "url", body: str = "html") -> DataFrame:
    """Formats pages as WARC resource records; adds ``file``, ``record`` (binary) and ``offset`` in the file.

    Records of a file follow in the order of all columns given. Null url or body count as empty.
    """
    content = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), content, F.lit(b"\r\n\r\n"))
    rows = pages.withColumn("file", file).withColumn("record", record).drop(body)
    before = Window.partitionBy("file").orderBy(*[c for c in pages.columns if c != body]).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long"))


def fixity_tree(records: DataFrame) -> list[DataFrame]:
    """The hashes of a replica (file, offset, record), from records up to file roots.

    Each level has file, node and hash; at the lowest, node is a record's offset.
    """
    levels = [stored(records.select("file", F.col("offset").alias("node"), F.sha2("record", 256).alias("hash")))]
    for size in [RANGE_BYTES] + [FAN] * (LEVELS - 1) + [0]:
        parent = F.expr(f"node div {size}") if size else F.lit(0).cast("long")
        ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["node"].cast("string"), x["hash"])), ",")
        levels.append(stored(levels[-1].groupBy("file", parent.alias("up")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("up", "node")))
    return levels


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as (file, offset, record).

    Returns file, offset, and state: ``changed``, ``missing`` (only ``one`` has it) or
    ``extra`` (only ``other`` has it). Equal replicas give no row. Null records hash as null and
    count as changed against any other. A null file is a
    file like others. A repeated (file, offset) is compared with each of its repeats.
    """
    # Within a struct, a null file equals itself.
    trees = [fixity_tree(x.withColumn("file", F.struct("file"))) for x in (one, other)]
    parents = None
    for k in reversed(range(len(trees[0]))):
        a, b = (t[k] for t in trees)
        if parents is not None:
            size = 0 if k == len(trees[0]) - 2 else RANGE_BYTES if k == 0 else FAN
            up = F.expr(f"node div {size}") if size else F.lit(0).cast("long")
            a, b = (x.withColumn("up", up).join(parents, ["file", "up"], "left_semi").drop("up") for x in (a, b))
        a, b = a.withColumnRenamed("hash", "hash_a").withColumn("in_a", F.lit(True)), b.withColumnRenamed("hash", "hash_b").withColumn("in_b", F.lit(True))
        differ = stored(a.join(b, ["file", "node"], "full").where("in_a is null or in_b is null or not (hash_a <=> hash_b)"))
        parents = differ.select("file", F.col("node").alias("up")).distinct()
    state = F.when(F.col("in_b").isNull(), "missing").when(F.col("in_a").isNull(), "extra").otherwise("changed")
    return differ.select("file.file", F.col("node").alias("offset"), state.alias("state"))
