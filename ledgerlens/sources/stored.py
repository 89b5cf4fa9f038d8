"""Parquet tables that are kept between runs and updated part by part.

A stored table is split into parts, say by month or by a hash of the account. An
update writes new files for the parts that it changes and then appends one small
file that names the folder of every part. Readers follow the newest such file, so
they see either the old state or the new one, never a mixture, and parts without
changes keep their files. Nothing is overwritten or deleted: files that no
reader needs any more can be expired by age.

One writer at a time may update a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.session import OPEN_FILES, setting

PART = "part"
POINTER = "version bigint, batch string, part string, run string"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The part of a row when rows are spread over ``buckets`` by their keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


@dataclass(frozen=True)
class Pending:
    """Rows that are written but not published: the parts that hold them and those that they replace (None for all)."""

    rows: DataFrame
    run: str
    parts: list[str]
    replaced: set[str] | None


class StoredTable:
    """A table with ``schema`` under ``path``. It starts out empty.

    ``part`` says to which part a row belongs. The number of parts must be
    bounded, since the Spark driver lists them.

    With ``gather`` the rows of a part are brought together before they are
    written, which makes few files but shuffles every row. A table of few parts
    can do without: each task then writes one file for every part it has rows of.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, part: Column, gather: bool = True):
        self.spark, self.path, self.part, self.gather = spark, path.rstrip("/"), part, gather
        self.schema = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema

    def _pointer(self) -> tuple[int, str | None, dict[str, str]]:
        """Newest version, the batch that wrote it, and the folder of each part."""
        try:
            pointers = self.spark.read.schema(POINTER).parquet(f"{self.path}/versions")
            newest = pointers.select("version").orderBy(F.desc("version")).limit(1).collect()
            rows = pointers.where(F.col("version") == newest[0][0]).collect() if newest else []
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        if not rows:
            return 0, None, {}
        return rows[0]["version"], rows[0]["batch"], {row["part"]: row["run"] for row in rows if row["part"] is not None}

    @property
    def version(self) -> int:
        """Number of updates so far."""
        return self._pointer()[0]

    @property
    def last_batch(self) -> str | None:
        return self._pointer()[1]

    def files_of_parts(self) -> dict[str, str]:
        """The folder that holds each part at present."""
        return {part: f"{self.path}/data/run={run}/part={part}" for part, run in self._pointer()[2].items()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The present rows, of the given parts or of all."""
        folders = self.files_of_parts()
        chosen = [folders[part] for part in (folders if parts is None else parts) if part in folders]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*chosen)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts to which ``rows`` belong."""
        return sorted(row[0] for row in rows.select(self.part.alias(PART)).distinct().collect())

    def write(self, rows: DataFrame, parts: Iterable[str] | None = None) -> Pending:
        """Write ``rows`` as the whole content of ``parts`` (by default of all parts) without showing them to readers yet.

        ``rows`` may be computed from what ``read`` returned.
        """
        run = uuid.uuid4().hex
        folder = f"{self.path}/data/run={run}"
        named = rows.select(*(F.col(field.name).cast(field.dataType) for field in self.schema), self.part.alias(PART))
        gathered = named.hint("rebalance", PART) if self.gather else named
        with setting(self.spark, OPEN_FILES, "0" if self.gather else "64"):
            gathered.write.option("compression", "zstd").partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder)
        # The part is the name of the folder that holds a file, so no job has to read it.
        names = {unquote(file.rsplit("/", 2)[-2]).removeprefix(f"{PART}=") for file in written.inputFiles()}
        return Pending(written, run, sorted(names), None if parts is None else set(parts))

    def publish(self, pending: Pending, batch: str | None = None) -> None:
        """Let readers see what ``write`` has written.

        ``batch`` is kept as ``last_batch``, by which a repeated run can see that its work is done.
        """
        version, _, current = self._pointer()
        replaced = set(current) if pending.replaced is None else pending.replaced
        now = {part: run for part, run in current.items() if part not in replaced} | dict.fromkeys(pending.parts, pending.run)
        places = [{}, *({"part": part, "run": run} for part, run in now.items())]
        pointer = self.spark.range(0, 1, 1, 1).select(
            F.lit(version + 1).cast("bigint").alias("version"), F.lit(batch).cast("string").alias("batch"),
            F.inline(F.from_json(F.lit(json.dumps(places)), "array<struct<part: string, run: string>>")))
        pointer.write.mode("append").parquet(f"{self.path}/versions")

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None, batch: str | None = None) -> None:
        """``write`` and ``publish`` in one step."""
        self.publish(self.write(rows, parts), batch)

    def upsert(self, rows: DataFrame, key: Sequence[str], batch: str | None = None) -> None:
        """Add ``rows``, one per ``key``; they take the place of stored rows with the same key.

        ``rows`` are evaluated twice.
        """
        parts = self.parts_of(rows)
        if parts:
            kept = self.read(parts).join(rows.select(*key), list(key), "left_anti")
            self.replace(kept.select(*rows.columns).unionByName(rows), parts, batch)
