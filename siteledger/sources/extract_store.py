"""Storage for loaded extracts, with a ledger of every delivery.

    loads/<number>/   the records written by one load; immutable
    ledger/           one row per file name and content hash, with its outcome and the last load that processed it
    faults/           error details for each extract rejected by the last load

An extract is identified by its full file name, and its records come from the latest load that stored that name. A load
commits when it is merged into the ledger, so one that fails earlier has no effect. Only one writer may run at a time.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from siteledger.operators.picks import first_per_key
from siteledger.operators.skew import join_group_aggregates
from siteledger.session import (
    COMPACT_PARQUET_OPTIONS,
    materialize_sized,
    run_concurrently,
)
from siteledger.sources import files
from siteledger.sources.deliveries import Deliveries
from siteledger.sources.extracts import MAX_ERRORS_SHOWN, format_parse_error
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import LONG, TEXT, build_schema
from siteledger.sources.tables import create_empty_df, write_table

log = logging.getLogger(__name__)

RECORD_KEY_SCHEMA = build_schema(file_name=TEXT, record_no=LONG)

# `outcome` is either `STORED` or the rejection reason.
LEDGER_SCHEMA = build_schema(
    file_name=TEXT, content_hash=TEXT, outcome=TEXT, records=LONG, load=LONG
)
STORED = "stored"

_DELIVERY_KEY = ["file_name", "content_hash"]


class LoadResult(NamedTuple):
    """The `records` written by a load and the errors (`faults`) of the extracts it rejected."""

    records: DataFrame
    faults: DataFrame


@dataclass(frozen=True)
class ExtractStore:
    """A store of extracts whose records have the `RECORD_KEY_SCHEMA` columns followed by `fields`."""

    spark: SparkSession
    folder: str
    fields: StructType

    def ledger(self) -> DataFrame:
        """Return one row per delivered file name and content hash, whether stored or rejected."""
        return self._ledger().read()

    def extracts(self) -> DataFrame:
        """Return the ledger row for the latest stored version of each file name."""
        return first_per_key(
            self.ledger().filter(col("outcome") == STORED),
            ["file_name"],
            [desc("load")],
        )

    def read(self) -> DataFrame:
        """Read the records of all current `extracts`. Fully superseded loads are not scanned."""
        current = materialize_sized(
            self.extracts().select("file_name", "load", "records")
        )
        load_ids = [
            load_id for (load_id,) in current.select("load").distinct().collect()
        ]
        records = join_group_aggregates(
            self._scan(load_ids),
            current,
            ["file_name", "load"],
            "records",
            "left_semi",
            ["record_no"],
        )
        return records.drop("load")

    def load(
        self,
        parsed: Deliveries,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> LoadResult:
        """Load valid extracts, replacing records with the same file name. Malformed ones only get a ledger entry.

        `transform` is applied to the raw records before they are stored. Without it, the records depend only on the
        file content, so an extract that is already stored with the same content is skipped.
        """
        load_id = (
            int(
                max(
                    files.list_committed_dirs(self.spark, f"{self.folder}/loads"),
                    default=0,
                )
            )
            + 1
        )
        incoming = parsed.files.join(parsed.hashes, "file", "left").fillna(
            {"content_hash": ""}
        )
        if not transform:
            incoming = incoming.join(self.extracts(), _DELIVERY_KEY, "left_anti")
        incoming, errors = run_concurrently(
            self.spark,
            lambda: materialize_sized(incoming),
            lambda: write_table(parsed.faults(), f"{self.folder}/faults"),
        )
        for error in errors.take(MAX_ERRORS_SHOWN):
            log.warning(
                "Not loaded: %s; see %s/faults",
                format_parse_error(error, parsed.layout.encoding),
                self.folder,
            )

        records = parsed.only(incoming.filter("is_sound")).accepted_records()
        load_col = lit(load_id).cast(LONG)
        records = (transform(records) if transform else records).withColumn(
            "load", load_col
        )
        written = write_table(
            records.select(*self._stored_schema().names),
            self._load_path(load_id),
            **COMPACT_PARQUET_OPTIONS,
        )
        entries = incoming.join(errors.select("file", "reason"), "file", "left")
        self._ledger().merge(
            entries.withColumns(
                {"outcome": coalesce("reason", lit(STORED)), "load": load_col}
            )
        )
        return LoadResult(written.drop("load"), errors)

    def _ledger(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/ledger", LEDGER_SCHEMA, _DELIVERY_KEY
        )

    def _stored_schema(self) -> StructType:
        return StructType([*RECORD_KEY_SCHEMA, *self.fields, *build_schema(load=LONG)])

    def _load_path(self, load_id: int) -> str:
        return f"{self.folder}/loads/{load_id:010d}"

    def _scan(self, load_ids: list[int]) -> DataFrame:
        if not load_ids:
            return create_empty_df(self.spark, self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(
            *map(self._load_path, load_ids)
        )
