"""Exact de-duplication of texts against a persistent index of digests.

The index is a table bucketed and sorted by the SHA-256 of the text. A batch of
documents is reduced to one row per digest, the digests the index already holds are
removed by a sort-merge anti-join (the index side is neither shuffled nor sorted again),
and the rest is appended. Every step is a DataFrame operation.

Equal texts are texts of identical characters; a NULL text counts as the empty text. Of
equal texts within a batch the row with the largest doc_id stays; a text that an earlier
batch brought stays with that batch's document. Copies that also repeat the doc_id share
one decision, and `unique_documents` returns one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small, new_work_dir

# Digests of the largest groups, looked up by broadcast so that no group lands in one task.
BROADCAST_GROUPS = 1000
# Dropped rows (about 100 bytes each) that may be broadcast; more are joined by a shuffle.
MARKED_ROWS = 500_000

INDEX_COLUMNS = ["text_sha256", "keep_id", "group_size", "id_copies", "batch"]

REFERENCE_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


class DigestIndex:
    """A catalog table of text digests that grows by one append per batch of documents."""

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int | None = None):
        """Open `table`, or prepare to create it at `path` with `buckets` buckets.

        buckets defaults to the session's number of shuffle partitions and is fixed once
        the table exists; choose it so that one bucket of the finished index fits a task.
        """
        self.spark, self.table, self.path = spark, table, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if spark.catalog.tableExists(table):
            described = spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()
            self.buckets = int(described["data_type"])

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new texts of docs (doc_id, text) and return a decision per document.

        Returns doc_id, keep_id, group_size (equal texts in the batch that brought the
        text), kept, text_sha256, and id_copies (rows of the kept text that repeat keep_id).
        """
        digests = written(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")), "digests")
        batch = uuid.uuid4().hex
        self._append(digests, batch)
        index = self.spark.table(self.table)
        largest = index.orderBy(F.desc("group_size"), "text_sha256").limit(BROADCAST_GROUPS)
        routed = digests.join(F.broadcast(largest), "text_sha256", "left")
        in_largest = F.col("group_size").isNotNull()
        rest = routed.filter(~in_largest).select("text_sha256", "doc_id").join(index, "text_sha256")
        found = routed.filter(in_largest).unionByName(rest)
        kept = (F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "id_copies")

    def _append(self, digests: DataFrame, batch: str) -> None:
        by_id = digests.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies"))
        groups = by_id.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            F.coalesce(F.max_by("copies", "doc_id"), F.max("copies")).alias("id_copies"),
            F.lit(batch).alias("batch"),
        )
        if self.spark.catalog.tableExists(self.table):
            groups = groups.join(self.spark.table(self.table).select("text_sha256"), "text_sha256", "left_anti")
        writer = groups.select(*INDEX_COLUMNS).repartition(self.buckets, "text_sha256").write.mode("append")
        writer = writer.bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
        (writer.option("path", self.path) if self.path else writer).saveAsTable(self.table)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under the session's shared checkpoint folder."""
    path = new_work_dir(spark, "digest_index")
    return DigestIndex(spark, "digest_index_" + uuid.uuid4().hex[:12], path)


def unique_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of docs whose text is new to the index, one for each text, all columns kept."""
    decisions = index.add(docs)
    marks = (
        decisions.filter(~F.col("kept") | (F.col("id_copies") > 1))
        .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"), F.col("kept").alias("_kept"))
        .distinct()
    )
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    marked = docs.join(broadcast_if_small(marks, MARKED_ROWS), docs["doc_id"].eqNullSafe(F.col("_id")) & (digest == F.col("_digest")), "left")
    once = marked.filter(F.col("_kept").isNull()).select(*docs.columns)
    repeated = marked.filter("_kept").dropDuplicates(["_id", "_digest"]).select(*docs.columns)
    return once.unionByName(repeated)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the group's size and the digest."""
    docs = read_table(spark, data_dir, "documents")
    return new_index(spark).add(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
