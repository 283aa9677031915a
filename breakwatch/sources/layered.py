"""Tables that change in place, a few days at a time.

A change writes its new rows as one more layer of files, partitioned by
business date, and then adds one row to the table's log.  That row names the
layer and the days that the change clears in all earlier layers.  Readers see
the layers that the log names, without the cleared days, so that

* an append writes the new rows only, and clearing days writes no rows at all;
* a change is seen whole or not at all, and one that stopped part-way leaves
  the table as it was;
* the log tells which changes were made, so a repeated run can leave them out.

Days are partitions: what a change cleared is never read.  A table has one
writer at a time.  Layers are never removed.

Many small changes may share one layer.  Its rows then tell the numbers of the
changes that add and remove them, and readers see those that hold after the
last change of the layer that is in the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakwatch.sources.sinks import read_if_exists, write_table

DAY = "business_date"
# In a layer that several changes share: the numbers of the changes that add a row and remove it, null where none does.
SINCE, UNTIL = "_since", "_until"

_LOG = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("change", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("cleared", T.ArrayType(T.StructType([T.StructField(end, T.DateType()) for end in ("lo", "hi")]))),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    ]
)


@dataclass(frozen=True)
class LayeredTable:
    """A table with rows of ``schema``; its layers lie in ``store``, where branches of it find them too.

    A layer may lack columns of ``schema``, which are then null, and have others.
    """

    spark: SparkSession
    store: str
    name: str
    schema: T.StructType
    inherited: tuple[Row, ...] = ()

    def changes(self) -> list[Row]:
        """The log, oldest change first: one row for each."""
        log = read_if_exists(self.spark, f"{self.store}/{self.name}", _LOG)
        return [*self.inherited, *(log.orderBy("number").collect() if log is not None else [])]

    def branch(self, name: str, schema: T.StructType | None = None, *, upto: int | None = None) -> LayeredTable:
        """A table that starts as this one is now, or was after ``upto`` changes, and changes on its own.

        Nothing is copied.  The branch belongs to that state: from another one, the same name starts anew.
        """
        changes = self.changes()[:upto]
        state = sha256("|".join(f"{c.change}, {c.layer}" for c in changes).encode()).hexdigest()[:16]
        return replace(self, name=f"{name}/{state}", schema=schema or self.schema, inherited=tuple(changes))

    def change(
        self,
        name: str,
        rows: DataFrame | None = None,
        *,
        clear: Iterable[tuple[date | None, date | None]] = (),
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Clear ranges of days (both ends included), then add ``rows``; ``counts`` are kept in the log.

        A range without any end clears the whole table, rows without a day included.
        """
        layer = self.add_layer(rows) if rows is not None else None
        self.log([(len(self.changes()), name, layer, [tuple(days) for days in clear], dict(counts or {}))])

    def add_layer(self, rows: DataFrame) -> str:
        """Write rows that nobody sees before the log names their layer; returns its name."""
        layer = uuid.uuid4().hex
        write_table(rows, self.layer_path(layer), partition_by=[DAY])
        return layer

    def layer_path(self, layer: str) -> str:
        return f"{self.store}/layers/layer={layer}"

    def log(self, entries: list[tuple]) -> None:
        """Add changes to the log in one write: number, name, layer, cleared ranges of days and counts of each."""
        write_table(self.spark.createDataFrame(entries, _LOG).coalesce(1), f"{self.store}/{self.name}", mode="append")

    def compact(self) -> None:
        """Write the rows that the table has now as one layer, which is all that readers need from then on."""
        self.change("compact", self.read(), clear=[(None, None)])

    def read(self, change: str | None = None) -> DataFrame:
        """The rows of the table, or only those that one change has added and none has cleared since."""
        older: list[str] = []
        hidden: list[Column] = []
        chosen: list[str] = []
        latest: dict[str, int] = {}
        for row in self.changes():
            if any(days.lo is None and days.hi is None for days in row.cleared):
                older, hidden, chosen = [], [], []
            elif older:
                hidden += [F.col("layer").isin(older) & F.col(DAY).between(*map(F.lit, days)) for days in row.cleared]
            if row.layer:
                if row.layer not in latest:
                    older.append(row.layer)
                latest[row.layer] = row.number
                if change in (None, row.change) and chosen[-1:] != [row.layer]:
                    chosen.append(row.layer)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        numbers = [T.StructField(name, T.IntegerType()) for name in (SINCE, UNTIL)]
        schema = T.StructType([*self.schema, *numbers, T.StructField("layer", T.StringType())])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.store}/layers")
        rows = reader.parquet(*map(self.layer_path, chosen))
        last = F.create_map(*[F.lit(part) for layer in chosen for part in (layer, latest[layer])])[F.col("layer")]
        hidden += [F.col(SINCE) > last, F.col(UNTIL) <= last]
        rows = rows.where(~reduce(Column.__or__, [F.coalesce(one, F.lit(False)) for one in hidden]))
        return rows.select(*self.schema.fieldNames())


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when the Parquet files at ``path`` do; their content is not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = reader.load(path).agg(F.count(F.lit(1)), F.sum(file)).first()
    return f"{count} files, {total}"
