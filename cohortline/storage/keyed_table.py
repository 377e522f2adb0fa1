"""Upserts on plain Parquet, with a cost that scales with the changes rather than the table size."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cohortline.errors import CohortlineError, MissingInputError
from cohortline.operators.joins import matching
from cohortline.operators.picks import first_per_key
from cohortline.operators.rows import union_by_name
from cohortline.storage import files
from cohortline.storage.warehouse import Warehouse

NUM_BUCKETS = 4096
_BUCKET = "bucket"
_BATCH = "written_in_batch"
_DELETED = "deleted"
# Parquet skips data at the page level, so small pages reduce the data scanned by a lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Larger key sets are not broadcast, so filtering by them would itself require a shuffle.
_SMALL_KEY_SET_THRESHOLD = 2**18


class LookupKeys:
    """Distinct lookup keys and their bucket IDs in any table clustered by those columns."""

    def __init__(self, values: DataFrame) -> None:
        self.values = values

    @cached_property
    def _summary(self) -> Row:
        buckets = collect_set(_bucket_id(self.values.columns)).alias("buckets")
        return self.values.agg(buckets, count("*").alias("size")).first()

    @property
    def few(self) -> bool:
        """Whether the key set is small enough to broadcast, so filtering needs no shuffle."""
        return self._summary.size <= _SMALL_KEY_SET_THRESHOLD

    @cached_property
    def in_buckets(self) -> Column:
        """A predicate for Parquet data skipping, built from at most `NUM_BUCKETS` bucket IDs."""
        bucket_ids = self._summary.buckets
        if len(bucket_ids) > NUM_BUCKETS // 4:
            # With this many buckets, almost no pages could be skipped.
            return lit(True)
        in_list = ", ".join(map(str, sorted(bucket_ids) or [-1]))
        return expr(f"{_BUCKET} IN ({in_list}) OR {_BUCKET} IS NULL")


class KeyedTable:
    """A merge-on-read Parquet table made up of a base and numbered change layers.

    The table directory holds the base (batch 0), which is a plain Parquet table. Batch `n` writes
    only its changed rows to `_changes/<n>`, superseding all earlier rows with the same keys. Each
    batch reads the table as of the previous batch and overwrites only its own directory, so
    retries are idempotent. Change layers are merged into one when there are more than
    `max_layers`; only `compact` rewrites the base.

    With `cluster_by`, rows are sorted by a hash `bucket` of those columns, so lookups can skip
    the row groups and pages of all other buckets.

    A change whose `live_count` column is 0 deletes its key. Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        live_count: str | None = None,
        cluster_by: Sequence[str] = (),
        max_layers: int = 16,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()
        self.key = list(key)
        self.live_count = live_count
        self.cluster_by = list(cluster_by)
        self.max_layers = max_layers
        self._copy = f"{name}.compacting"
        self._copy_state = warehouse.path(f"{self._copy}/_state")

    def next_batch(self) -> int:
        """Return the last complete batch ID plus one, or 0 for a new table."""
        if layers := self._layers(None):
            return _parse_batch_number(layers[-1]) + 1
        return int(self._copy_in_use() or self.warehouse.holds(self.name))

    def require_open(self, batch_id: int) -> None:
        """Raise if later batches depend on `batch_id`. Only the latest batch can be replayed."""
        if batch_id < self.next_batch() - 1:
            raise CohortlineError(
                f"{self.name} is past batch {batch_id}; was its checkpoint lost?"
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of`, which defaults to the last complete batch.

        The table is empty before batch 0. The base is usually by far the largest part, so it is
        only filtered and never ranked.
        """
        return self._current(as_of, lit(True), lambda rows: rows)

    def lookup(self, keys: LookupKeys, as_of: int) -> DataFrame:
        """Return the rows as of batch `as_of` whose `cluster_by` columns match one of `keys`.

        The base is filtered by key before changes are applied, so lookups of the same keys as of
        different batches share that step.
        """
        filter_by_keys = partial(matching, keys=keys.values.toDF(*self.cluster_by))
        return self._current(as_of, keys.in_buckets, filter_by_keys)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the base with `rows`, drop all change layers and return the stored rows."""
        rows = self._with_bucket(rows.to(self.schema))
        self._write(
            self.name, rows.hint("rebalance", _BUCKET) if self.cluster_by else rows
        )
        if self._copy_in_use():
            files.write_text(self.spark, self._copy_state, "retired")
        return self._scan([self.name]).select(self.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `rows` as batch `batch_id` and return the stored rows.

        Rows whose boolean `deleted` column is true are tombstones that delete their key.
        """
        self.require_open(batch_id)
        if batch_id == 0:
            return self.replace(rows)
        self._restore()
        if len(layers := self._layers(batch_id - 1)) > self.max_layers:
            self._write(
                f"{self._layer(batch_id - 1)}-folded", self._newest(self._scan(layers))
            )
        changes = rows.withColumn(_BATCH, lit(batch_id).cast("long")).to(
            self._stored_schema
        )
        self._write(self._layer(batch_id), self._with_bucket(changes))
        return self._scan([self._layer(batch_id)]).select(self.columns)

    def deletions(self, batch_id: int) -> DataFrame:
        """Return the keys marked as `deleted` in batch `batch_id`."""
        return (
            self._scan([self._layer(batch_id)])
            .filter(_DELETED)
            .select(*self.key, _DELETED)
        )

    def keep_first(
        self, candidates: DataFrame, order: Sequence[Column], batch_id: int
    ) -> DataFrame:
        """Upsert the first candidate per key by `order`, if it ranks ahead of the stored row.

        Superseded versions need not be filtered out, because they have already been outranked.
        """
        combined = union_by_name(
            [self._versions(candidates, batch_id), candidates.select(self.columns)]
        )
        top_ranked = first_per_key(combined, self.key, [*order, asc_nulls_last(_BATCH)])
        return self.upsert(top_ranked.filter(isnull(_BATCH)), batch_id)

    def add(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Add `deltas` to the stored totals. All non-key columns must be sums."""
        stored = self._newest(self._versions(deltas, batch_id))
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        has_delta = bool_or(isnull(_BATCH)).alias("touched")
        totals = (
            union_by_name([stored, deltas.select(self.columns)])
            .groupBy(self.key)
            .agg(has_delta, *sums)
        )
        return self.upsert(totals.filter("touched"), batch_id)

    def compact(self, as_of: int | None = None) -> None:
        """Rewrite the table as its snapshot at batch `as_of`, dropping all older versions.

        Readers fall back to a full backup while the base is rewritten. If compaction is
        interrupted, they keep using the backup until the next call restores the base. A compacted
        batch cannot be replayed.
        """
        self._restore()
        cleanup_dirs = (f"{self.name}/_changes", self._copy)
        if any(
            files.exists(self.spark, self.warehouse.path(name)) for name in cleanup_dirs
        ):
            with self.warehouse.safety_copy(self._copy, self.read(as_of)) as rows:
                files.write_text(self.spark, self._copy_state, "in use")
                self.replace(rows)

    def _copy_in_use(self) -> bool:
        return files.read_text(self.spark, self._copy_state) == "in use"

    def _restore(self) -> None:
        if self._copy_in_use():
            self.replace(self._scan([self._copy]))

    def _current(
        self,
        as_of: int | None,
        predicate: Column,
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if (self.next_batch() - 1 if as_of is None else as_of) < 0:
            return self._scan([]).select(self.columns)
        rows, layers = filter_rows(
            self._scan([self._base()]).filter(predicate)
        ), self._layers(as_of)
        if layers:
            changes = self._scan(layers).filter(predicate)
            same_key = reduce(
                and_, (rows[name].eqNullSafe(changes[name]) for name in self.key)
            )
            latest_changes = self._newest(changes) if len(layers) > 1 else changes
            is_live = col(self.live_count) != 0 if self.live_count else lit(True)
            upserts = latest_changes.filter(is_live & ~col(_DELETED).eqNullSafe(True))
            rows = rows.join(changes, same_key, "left_anti").union(filter_rows(upserts))
        return rows.select(self.columns)

    def _versions(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return row versions stored before `batch_id`, for at least the keys in `incoming`."""
        if batch_id == 0:
            return self._scan([])
        self._restore()
        versions = self._scan([self._base(), *self._layers(batch_id - 1)])
        if (
            self.cluster_by
            and (keys := LookupKeys(incoming.select(self.cluster_by))).few
        ):
            pruned = versions.filter(keys.in_buckets)
            key_struct = struct(*self.key).alias("whole_key")
            versions = matching(
                pruned.select("*", key_struct), incoming.select(key_struct).distinct()
            )
        return versions.withColumn(_BATCH, zeroifnull(_BATCH))

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc(_BATCH)))
        return (
            versions.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
        )

    def _base(self) -> str:
        name = self._copy if self._copy_in_use() else self.name
        if not self.warehouse.holds(name):
            raise MissingInputError(
                f"{self.warehouse.root} holds no table {name} that is complete"
            )
        return name

    def _layer(self, batch_id: int) -> str:
        return f"{self.name}/_changes/{batch_id:010d}"

    def _layers(self, as_of: int | None) -> list[str]:
        """List complete change layers up to `as_of`, excluding any merged into a later layer."""
        folder, layers = f"{self.name}/_changes", []
        names = files.list_folder(self.spark, self.warehouse.path(folder))
        for name in reversed([] if names and self._copy_in_use() else names):
            if as_of is not None and _parse_batch_number(name) > as_of:
                continue
            if self.warehouse.holds(f"{folder}/{name}"):
                layers.insert(0, f"{folder}/{name}")
                if name.endswith("folded"):
                    break
            elif as_of is not None and not name.endswith("folded"):
                raise MissingInputError(
                    f"batch {name} of {self.name} is no longer complete"
                )
        return layers

    @cached_property
    def _stored_schema(self) -> StructType:
        schema = StructType(list(self.schema)).add(_BUCKET, "integer")
        return schema.add(_BATCH, "long").add(_DELETED, "boolean")

    def _scan(self, names: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        rows = reader.parquet(*map(self.warehouse.path, names))
        # limit(0) marks a new table as empty, so the optimizer prunes it from joins and unions.
        return rows if names else rows.limit(0)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_BUCKET, _bucket_id(self.cluster_by))
            if self.cluster_by
            else rows
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        if self.cluster_by:
            # Sorting by key groups similar rows, which compress better on disk and in shuffles.
            sorted_rows = rows.sortWithinPartitions(_BUCKET, *self.key)
            self.warehouse.replace(name, sorted_rows, **_SMALL_PAGE_OPTIONS)
        else:
            self.warehouse.replace(name, rows)


def _bucket_id(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_BUCKETS)).cast("int")


def _parse_batch_number(layer: str) -> int:
    return int(layer.rpartition("/")[2].removesuffix("-folded"))
