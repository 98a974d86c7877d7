"""Exact deduplication as a stateful streaming query over a growing folder of Parquet files.

State is stored in RocksDB and never expires. It maps each digest to the id of the first document
seen with it (the owner) and a locator for that document's text: a file path and row index. No
text is held in state. When a document matches a known digest, both texts are fetched by locator
and compared in full, so a hash collision never merges different texts.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from loanloom.llm.documents import (
    DOC_ID,
    TEXT,
    deduplicate_by_id,
    split_by_key_bitmap,
    text_or_empty,
    prefiltered_anti_join,
)
from loanloom.settings import unless_configured
from loanloom.sources.folder import create_stream_reader
from loanloom.storage.scratch import brief_scratch_folder, resolve_output_folder
from loanloom.storage.tables import materialize, create_report_table, write_table
from loanloom.storage.versioned import AppendTable
from loanloom.streaming.runner import FILES_PER_BATCH, run_stream

_SOURCE_SCHEMA = f"{DOC_ID} long, {TEXT} string"
_DECISION_SCHEMA = f"{DOC_ID} long, digest binary, owner_id long, variant string"
_LOCATOR_COLUMNS = ["file", "row"]

# By default each partition's state store preallocates megabytes of disk, even when nearly empty.
_ALLOW_FALLOCATE_SETTING = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"

# By default a state store stays loaded between micro-batches and retains its off-heap memory.
_UNLOAD_ON_COMMIT_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

# Matches any whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to one space. Null is treated as empty."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class ExactDeduplicator:
    """Incrementally groups the documents under ``source`` by their :func:`normalised_text`.

    ``source`` is a Parquet file or folder whose files must stay in place. A later run with the
    same ``state_dir`` ingests only new files, and rereads old ones only to verify digest matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = resolve_output_folder(spark, state_dir)
        self._digest = digest
        self._decisions = AppendTable(spark, f"{self._folder}/decisions")

    def ingest(
        self, *, follow: bool = False, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process all new documents. With ``follow``, keep running until the query is stopped."""
        reader, path = create_stream_reader(self._spark, self._source, files_per_batch)
        new_docs = reader.schema(_SOURCE_SCHEMA).parquet(path).filter(isnotnull(DOC_ID))
        # Order by batch timestamp first, so that a later document never replaces an owner.
        occurrence = struct(
            current_timestamp().alias("time"), DOC_ID, *_build_locator_columns()
        )
        keyed = new_docs.select(
            self._digest(normalised_text()).alias("digest"),
            occurrence.alias("occurrence"),
        )
        # Each document updates two state keys: one per digest and one per document ("receipt").
        # A batch thus emits its documents and their owners, and no key accumulates a whole group.
        receipt_key = explode(array(lit(None), col("occurrence")[DOC_ID]))
        grouped = keyed.withColumn("receipt", receipt_key).groupBy("digest", "receipt")
        updates = grouped.agg(F.min("occurrence").alias("first"))
        with unless_configured(self._spark, _ALLOW_FALLOCATE_SETTING, "false"):
            run_stream(updates, self._folder, self._decide, follow, "update")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``digest`` and the digest's stable ``owner_id`` per ingested document.

        ``variant`` holds the normalised text if it differs from the owner's, and is null otherwise.
        """
        if not self._decisions.version:
            return create_report_table(self._spark, [], _DECISION_SCHEMA)
        return self._decisions.read()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per document.

        The smallest id in each duplicate group is kept. Texts are compared in full, and null equals
        empty. Rows with a null id are dropped. Rows with the same id and text count once, even
        across batches; an id with several distinct texts gets one row per text. Other columns are
        not read, and empty input gives an empty result.
        """
        group_key_expr = "concat(digest, binary(coalesce(':' || variant, ''))) AS class"
        members = (
            self.decisions().selectExpr(DOC_ID, "digest", group_key_expr).distinct()
        )
        group_stats = members.groupBy("class").agg(
            F.min(DOC_ID).alias("keep_id"), count("*").alias("group_size")
        )
        # Materialize the aggregate so that Spark can split skewed partitions in the join.
        joined = members.join(
            materialize(group_stats.filter("group_size > 1")), "class", "left"
        )
        keep_id = coalesce("keep_id", DOC_ID)
        return joined.select(
            DOC_ID,
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col(DOC_ID)).alias("kept"),
            "digest",
        )

    def _decide(self, updates: DataFrame, batch_label: str) -> None:
        with brief_scratch_folder(self._spark) as folder:
            # Reading a batch commits its state, so it is read exactly once, even on a replay.
            flattened = updates.select("digest", "receipt", "first.*").drop("time")
            flattened.write.parquet(f"{folder}/new")
            if self._decisions.has(batch_label):
                return
            # Use the main session: the streaming session disables AQE, which handles skewed keys.
            updates = self._spark.read.parquet(f"{folder}/new")
            owners = updates.filter("receipt IS NULL").select(
                "digest", DOC_ID, *_LOCATOR_COLUMNS
            )
            owners = owners.toDF("digest", "owner_id", "owner_file", "owner_row")
            new_docs = (
                updates.filter("receipt IS NOT NULL")
                .drop("receipt")
                .join(owners, "digest")
            )
            new_docs = write_table(new_docs, f"{folder}/arrivals")
            is_owner = expr("file = owner_file AND row = owner_row")
            new_owners = new_docs.filter(is_owner).select(DOC_ID, "digest", "owner_id")
            matches = self._compare_with_owners(new_docs.filter(~is_owner))
            self._decisions.append(
                matches.unionByName(new_owners, allowMissingColumns=True), batch_label
            )

    def _compare_with_owners(self, matches: DataFrame) -> DataFrame:
        """Compare each digest match's text with its owner's, reading only the files needed."""
        source_files = (
            matches.select("file").union(matches.select("owner_file")).distinct()
        )
        paths = [_uri_to_escaped_path(row.file) for row in source_files.collect()]
        if not paths:
            return create_report_table(self._spark, [], _DECISION_SCHEMA)
        source_docs = (
            self._spark.read.schema(_SOURCE_SCHEMA)
            .parquet(*paths)
            .select(DOC_ID, TEXT, *_build_locator_columns())
        )

        def fetch_texts(id_column: str) -> DataFrame:
            rows, _ = split_by_key_bitmap(
                source_docs, matches.select(col(id_column).alias(DOC_ID)), DOC_ID
            )
            return rows.select(*_LOCATOR_COLUMNS, normalised_text().alias(TEXT))

        owner_texts = fetch_texts("owner_id").toDF(
            "owner_file", "owner_row", "owner_text"
        )
        text_pairs = matches.join(fetch_texts(DOC_ID), _LOCATOR_COLUMNS).join(
            owner_texts, ["owner_file", "owner_row"]
        )
        variant = nullif(TEXT, "owner_text").alias("variant")
        return text_pairs.select(DOC_ID, "digest", "owner_id", variant)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :meth:`ExactDeduplicator.groups` keeps, with all their columns.

    The texts are staged in temporary files while the stream runs. Ids are handled as described in
    :mod:`loanloom.llm.documents`.
    """
    docs = deduplicate_by_id(docs)
    with brief_scratch_folder(docs.sparkSession) as folder:
        staged = docs.select(
            col(DOC_ID).cast("long").alias(DOC_ID), text_or_empty().alias(TEXT)
        )
        staged.write.parquet(f"{folder}/texts")
        deduplicator = ExactDeduplicator(docs.sparkSession, f"{folder}/texts")
        with unless_configured(docs.sparkSession, _UNLOAD_ON_COMMIT_SETTING, "true"):
            deduplicator.ingest()
    return prefiltered_anti_join(
        docs, materialize(deduplicator.groups().filter("NOT kept").select(DOC_ID))
    )


def _build_locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so the reader treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
