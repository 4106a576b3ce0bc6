"""Parquet tables that persist across job runs."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rostermend.operators.rows import union_by_name
from rostermend.storage.filesystem import FileSystem, escape_glob
from rostermend.storage.versions import Version, VersionedFolder

_PARTS_PER_LEVEL = 7


class UnmergedTableError(ValueError):
    """Raised when a keyed table is read without the merge function that resolves current rows."""


class _Part(NamedTuple):
    """A folder of Parquet files and its compaction level."""

    folder: str
    level: int = 0

    @property
    def is_borrowed(self) -> bool:
        """Whether this part is external data that the table was initialized from."""
        return "/" in self.folder


class StoredTable:
    """A table in a versioned folder that is updated atomically and stays readable during writes."""

    IS_KEYED = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = VersionedFolder(spark, root)

    def exists(self) -> bool:
        return self._folder.current() is not None

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the current version."""
        version = self._folder.current()
        return version.notes.get(key, default) if version else default

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        version = self._folder.get(number) if number else self._folder.current()
        if version is None:
            raise FileNotFoundError(f"no table is stored in {self.root}")
        return version

    def read(self) -> DataFrame:
        return self.read_as_of(self.version())

    def read_as_of(self, version: Version) -> DataFrame:
        if version.notes.get("is_keyed") and not self.IS_KEYED:
            raise UnmergedTableError(
                f"only the stream that keeps {self.root} can read it"
            )
        return self._scan(version, _get_parts(version))

    def start_empty(self, schema: StructType) -> "StoredTable":
        """Create an empty, readable table with ``schema`` if the table does not exist."""
        if not self.exists():
            self._folder.publish_notes(schema=schema.jsonValue(), parts=[])
        return self

    def start_from(self, parquet_path: str, schema: str) -> "StoredTable":
        """Register existing Parquet data as the first version, without copying or modifying it.

        This is a no-op if the table already exists.
        """
        if not self.exists():
            location = FileSystem(self.spark, parquet_path).absolute(parquet_path)
            self._folder.publish_notes(
                schema=StructType.fromDDL(schema).jsonValue(), parts=[_Part(location)]
            )
        return self

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and read back the new version."""
        version = self._write(rows, kept=[], level=0, notes=notes)
        return self._scan(version, _get_parts(version))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as a new part, compacting existing parts as needed.

        External data that the table was initialized from is copied into the new part, so the table
        then owns all its data. Full levels are also compacted into it, which keeps both the part
        count and write amplification logarithmic in the number of appends.
        """
        version = self._folder.current()
        retained_parts, level = _get_parts(version) if version else [], 0
        if any(part.is_borrowed for part in retained_parts):
            rows, retained_parts = (
                union_by_name([rows, self._scan(version, retained_parts)]),
                [],
            )
        while sum(part.level == level for part in retained_parts) >= _PARTS_PER_LEVEL:
            parts_to_compact = [part for part in retained_parts if part.level == level]
            rows = union_by_name([rows, self._scan(version, parts_to_compact)])
            retained_parts, level = [
                part for part in retained_parts if part.level != level
            ], level + 1
        self._write(rows, retained_parts, level, notes)

    def _write(
        self, rows: DataFrame, kept: Sequence[_Part], level: int, notes: dict[str, Any]
    ) -> Version:
        notes = {**notes, "schema": rows.schema.jsonValue(), "is_keyed": self.IS_KEYED}
        with self._folder.publishing(**notes) as version:
            rows.write.parquet(version.path)
            version.notes["parts"] = [*kept, _Part(version.name, level)]
        return version

    def _scan(self, version: Version, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        root = escape_glob(version.root)
        paths = [
            part.folder if part.is_borrowed else f"{root}/{part.folder}"
            for part in parts
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(StoredTable):
    """A merge-on-read table in which appends act as upserts, avoiding a full rewrite per change.

    ``merge`` reduces rows to one per key and is applied on both write and read. It must be
    associative, commutative and idempotent.
    """

    IS_KEYED = True

    def __init__(
        self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, root)
        self._merge = merge

    def read(self) -> DataFrame:
        return self._merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows without merging, for callers that aggregate them anyway."""
        return super().read()

    def _write(
        self, rows: DataFrame, kept: Sequence[_Part], level: int, notes: dict[str, Any]
    ) -> Version:
        return super()._write(self._merge(rows), kept, level, notes)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def _get_parts(version: Version) -> list[_Part]:
    return [_Part(*part) for part in version.notes["parts"]]
