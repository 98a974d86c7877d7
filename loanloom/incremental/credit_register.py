"""Incrementally maintain the bureau credits table and its features from raw deliveries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from loanloom.features import bureau
from loanloom.sources.deliveries import (
    BUREAU_LAYOUT,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from loanloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from loanloom.storage.tables import measured
from loanloom.storage.versioned import KeyedTable

_REPORT_COLUMNS = [*BUREAU_LAYOUT.schema.names, "line_id"]

# Sort key for selecting a credit's latest report. Nulls sort first, so dated reports supersede
# undated ones, and any delivered line supersedes an initial-load row from the same day.
_RECENCY_ORDER = "struct(days_credit_update, line_id)"

_MAX_BROADCAST_CREDITS = 2_000_000


class CreditRegister:
    """The latest report for each credit, plus a quarantine table of rejected lines.

    The latest report depends only on the set of reports seen, so merges are idempotent and
    independent of delivery order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.credits = KeyedTable(spark, f"{folder}/credits", [CREDIT_ID])
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["line_id"])

    def start_from(self, credits: DataFrame) -> None:
        """Load the initial credits, unless the register is already initialised."""
        if not self.credits.version:
            metadata_exprs = ("CAST(NULL AS bigint) AS line_id", "'kept' AS outcome")
            self.credits.upsert(
                credits.selectExpr(*BUREAU_LAYOUT.schema.names, *metadata_exprs)
            )

    def merge(self, lines: DataFrame, label: str | None = None) -> None:
        """Validate raw lines, quarantine invalid ones, and upsert the latest report per credit.

        A row's ``outcome`` is relative to the initial load: kept, updated or inserted.
        """
        with measured(validate_lines(lines, BUREAU_LAYOUT)) as validated:
            self.quarantine.upsert(get_rejected_lines(validated), label)
            latest = expr(
                f"max_by(struct({', '.join(_REPORT_COLUMNS)}), {_RECENCY_ORDER}) AS report"
            )
            updates = (
                get_accepted_rows(validated)
                .groupBy(CREDIT_ID)
                .agg(latest)
                .select("report.*")
            )
            with measured(updates):
                self.credits.upsert(self._winners(updates), label)

    def read(self) -> DataFrame:
        return self.credits.read()

    def owners_of_changes(self, since: int) -> DataFrame:
        """Return the old and new applicant ids of credits changed after version ``since``."""
        changed = self.credits.written_since(since)
        previous = self.credits.read(only=changed.select(CREDIT_ID), version=since)
        return (
            changed.select(APPLICANT_ID).union(previous.select(APPLICANT_ID)).distinct()
        )

    @contextmanager
    def history_of(
        self, applicants: DataFrame, balances: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the given applicants' credits and a superset of their monthly balances."""
        with measured(self.read().join(applicants, APPLICANT_ID, "semi")) as credits:
            # With too many credits to broadcast, it is cheaper to aggregate all balances first.
            if credits.count() <= _MAX_BROADCAST_CREDITS:
                balances = balances.join(
                    broadcast(credits.select(CREDIT_ID)), CREDIT_ID, "semi"
                )
            yield credits, balances

    def _winners(self, updates: DataFrame) -> DataFrame:
        existing = self.credits.read(only=updates.select(CREDIT_ID)).selectExpr(
            CREDIT_ID, f"{_RECENCY_ORDER} AS held_recency", "outcome AS held_outcome"
        )
        outcome_sql = (
            "IF(held_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
        )
        return (
            updates.join(existing, CREDIT_ID, "left")
            .filter(f"held_outcome IS NULL OR {_RECENCY_ORDER} > held_recency")
            .selectExpr(*_REPORT_COLUMNS, outcome_sql)
        )


class StoredBureauFeatures:
    """Compact bureau features, refreshed incrementally from a :class:`CreditRegister`.

    Each commit is labelled with the credits table version it reflects, so a refresh can find
    unprocessed changes even if an earlier run stopped right after a merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, [APPLICANT_ID])

    def refresh(self, register: CreditRegister, balances: DataFrame) -> None:
        """Recompute features for the previous and current owners of changed credits.

        Recomputed rows are marked ``refreshed``, and applicants with no remaining credits are
        deleted. The first call builds the full table.
        """
        credits_table = register.credits
        label = str(register.credits.version)
        if self._table.has(label):
            return
        if not self._table.version:
            features = bureau.compact(credits_table.read(), balances)
            self._table.upsert(features.withColumn("refreshed", lit(False)), label)
            return

        applicants = register.owners_of_changes(since=int(self._table.latest.label))
        with measured(applicants), register.history_of(applicants, balances) as (
            credits,
            reports,
        ):
            self._table.upsert(
                bureau.compact(credits, reports).withColumn("refreshed", lit(True)),
                label,
                deleted_keys=applicants.join(credits, APPLICANT_ID, "anti"),
            )

    def read(self) -> DataFrame:
        return self._table.read()
