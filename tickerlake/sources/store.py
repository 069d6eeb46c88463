"""Table store: named Parquet tables with overwrite and keyed upsert.

Parquet has no ``MERGE``, so every change computes new rows as a DataFrame
and writes them to a new folder.  One small file for each table says what is
current: the schema, the number of ticker buckets and the folders of each
bucket.  Replacing that file is the switch, so a reader never sees half a
table, a job that stops before the switch leaves the old rows, DataFrames
read earlier keep working, and a new process finds the tables under the same
root.

Tables keyed by ticker can be laid out in hash buckets of tickers.  A refresh
that touches a few tickers then writes only their buckets.  Rows may bring
columns that the table lacks: it takes them up, and older rows read as NULL.

Every switch is a numbered version that stays readable.  ``mark`` remembers
the versions of all tables and ``undo`` goes back to them, which is how a bad
load is taken back.  The store assumes a single writer for each table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions.growth import fitted, grown_schema


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the checkpoint folder that
    the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local session may use its
    warehouse folder instead."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


# Tables keyed by ticker can be laid out in this many hash buckets of
# tickers, so that a refresh rewrites only the buckets it touches.  Spark lists
# up to 32 folders without starting a job for it.
TICKER_BUCKETS = 32
BUCKET_COLUMN = "_bucket"
# The steps of a load that add and replace a row, NULL for none.
STEP_SCHEMA = StructType().add("_from", "integer").add("_until", "integer")
# Catalog schema of the single writes that make up tables in buckets.
WRITES_SCHEMA = "stored_writes"


def ticker_bucket(col: str = "ticker", buckets: int = TICKER_BUCKETS) -> F.Column:
    """Hash bucket of a ticker (NULL tickers share one bucket)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the session's shared checkpoint folder, so that later stages reuse the
    result (and a lost executor does not recompute the whole lineage)."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def ticker_list(tickers: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The distinct ``tickers``, computed once.  Up to ``most`` of them are sent
    to all tasks, so that a join with them leaves a large table where it is."""
    found = materialize(tickers.distinct())
    return F.broadcast(found) if found.count() <= most else found


class _Files:
    """Small text files and folder lists in any store that Hadoop reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm, self.gateway = spark._jvm, spark.sparkContext._gateway
        conf = spark._jsc.hadoopConfiguration()
        self.system = self.path(root).getFileSystem(conf)
        self.context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.system.getUri(), conf)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def read(self, name: str) -> str | None:
        if not self.system.exists(self.path(name)):
            return None
        stream = self.system.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        self.system.delete(self.path(name), True)

    def replace(self, name: str, text: str) -> None:
        """Write a new file and move it over ``name`` in one step."""
        new = self.path(f"{name}.{uuid.uuid4().hex[:12]}")
        stream = self.system.create(new)
        stream.write(bytearray(text.encode()))
        stream.close()
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        how = self.gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        self.context.rename(new, self.path(name), how)

    def folders(self, name: str) -> list[str]:
        return [f.getPath().getName() for f in self.system.listStatus(self.path(name)) if f.isDirectory()]

    def files(self, name: str) -> list[str]:
        if not self.system.exists(self.path(name)):
            return []
        return [f.getPath().getName() for f in self.system.listStatus(self.path(name)) if f.isFile()]

    def empty_files(self, name: str) -> list[str]:
        return [f.getPath().toString() for f in self.system.listStatus(self.path(name)) if not f.getLen() and f.isFile()]


class TableStore:
    """Named tables under one root folder.

    ``seed`` points a name at an existing location (for example the tables
    a previous system left); ``overwrite`` and ``replace_buckets`` write new
    rows and switch the name to them.  ``catalog`` also registers
    ``layer.table`` names in the session catalog.  ``buckets`` is the number
    of ticker buckets of new tables; size it so that a bucket stays a small
    share of the table (thousands at 100 TB).  A table keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = False, buckets: int = TICKER_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self.buckets = buckets
        self._files = _Files(spark, self.root)
        self._made: set[str] = set()  # folders of tables that this store wrote

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, catalog: bool = False, buckets: int = TICKER_BUCKETS) -> "TableStore":
        """A store in a new folder of the session's shared work root."""
        return cls(spark, f"{work_root(spark)}/tickerlake/{job}-{uuid.uuid4().hex[:12]}", catalog, buckets)

    def _base(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _state(self, name: str) -> dict | None:
        text = self._files.read(f"{self._base(name)}/current.json")
        return json.loads(text) if text else None

    def _switch(self, name: str, schema: str, buckets: int, folders: dict[str, list[str]]) -> DataFrame:
        """Make ``folders`` (by bucket; one entry ``all`` without buckets)
        the current content of ``name``, as its next version."""
        state = {"schema": schema, "buckets": buckets, "folders": folders, "version": max(self.versions(name), default=0) + 1}
        self._files.replace(f"{self._base(name)}/versions/{state['version']}.json", json.dumps(state))
        return self._make_current(name, state)

    def _make_current(self, name: str, state: dict) -> DataFrame:
        self._files.replace(f"{self._base(name)}/current.json", json.dumps(state))
        if self.catalog and "." in name:
            self._register(name)
        return self._rows(state)

    def versions(self, name: str) -> list[int]:
        """The numbers of the versions of ``name`` that can be read, oldest first."""
        return sorted(int(f.removesuffix(".json")) for f in self._files.files(f"{self._base(name)}/versions") if f.removesuffix(".json").isdigit())

    def _version(self, name: str, version: int) -> dict:
        return json.loads(self._files.read(f"{self._base(name)}/versions/{version}.json"))

    def mark(self, label: str) -> None:
        """Remember the current version of every table under ``label``.  A
        label that exists keeps its versions, so a load that is started
        again still marks the tables as they were before it."""
        file = f"{self.root}/marks/{label}.json"
        if self._files.read(file) is None:
            self._files.replace(file, json.dumps({name: self._state(name)["version"] for name in self.names()}))

    def undo(self, label: str) -> None:
        """Put all tables back to the versions that ``mark`` remembered.

        Nothing is computed or copied, and repeating it changes nothing, so
        an undo that was stopped is started again.  Tables that the mark
        doesn't know are emptied."""
        marked = json.loads(self._files.read(f"{self.root}/marks/{label}.json"))
        for name in self.names():
            if name in marked:
                self._make_current(name, self._version(name, marked[name]))
            else:
                self._make_current(name, self._state(name) | {"folders": {}, "buckets": self.buckets})

    def clean_up(self, name: str, keep: int = 3) -> None:
        """Remove all but the last ``keep`` versions of ``name`` from storage.

        Folders that a kept or marked version uses stay, and so do versions
        with folders that another store object wrote.  A clean-up that was
        stopped is finished by the next one."""
        marks = [json.loads(self._files.read(f"{self.root}/marks/{f}")) for f in self._files.files(f"{self.root}/marks") if f.endswith(".json")]
        versions = self.versions(name)
        kept = {*versions[-keep:], self._state(name)["version"], *(m[name] for m in marks if name in m)}
        folders = {v: {folder for group in self._version(name, v)["folders"].values() for folder in group} for v in versions}
        used = set().union(*(folders[v] for v in kept))
        for version in versions:
            if version not in kept and all(self._written(folder) in self._made for folder in folders[version]):
                for folder in folders[version] - used:
                    self._files.remove(folder)
                self._files.remove(f"{self._base(name)}/versions/{version}.json")

    @staticmethod
    def _written(folder: str) -> str:
        """The folder of the write that a bucket's folder belongs to."""
        parent, _, last = folder.rpartition("/")
        return parent if last.startswith(f"{BUCKET_COLUMN}=") else folder

    def names(self) -> list[str]:
        """All tables under the root, as ``layer.table`` or ``table``."""
        top = self._files.folders(self.root)
        layered = [f"{layer}.{f}" for layer in top if not self.exists(layer) for f in self._files.folders(f"{self.root}/{layer}")]
        return sorted(name for name in top + layered if self.exists(name))

    def open_catalog(self) -> list[str]:
        """Show all ``layer.table`` names of the root in the session's catalog,
        which a new session begins without, and return them."""
        names = [name for name in self.names() if "." in name]
        for name in names:
            self._register(name)
        return names

    def exists(self, name: str) -> bool:
        return self._state(name) is not None

    def location(self, name: str) -> str:
        """The folder of a table without buckets, else the table's own folder."""
        return self._state(name)["folders"].get("all", [self._base(name)])[0]

    def seed(self, name: str, path: str) -> None:
        """Use the table at ``path`` as the current version of ``name``."""
        self._switch(name, self.spark.read.parquet(path).schema.json(), 0, {"all": [path]})

    def read(self, name: str, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """Rows of ``name``, by default of its current version; of a bucketed
        table only those of the given ticker ``buckets``, if any are given."""
        return self._rows(self._state(name) if version is None else self._version(name, version), buckets)

    def _rows(self, state: dict, buckets: list[int] | None = None) -> DataFrame:
        schema, folders = StructType.fromJson(json.loads(state["schema"])), state["folders"]
        chosen = folders.values() if buckets is None or "all" in folders else [folders.get(str(b), []) for b in buckets]
        paths = [path for group in chosen for path in group]
        if "step" in state and paths:
            rows = self.spark.read.schema(StructType([*schema, *STEP_SCHEMA])).parquet(*paths)
            shown = F.coalesce(F.col("_from") <= state["step"], F.lit(True)) & F.coalesce(F.col("_until") > state["step"], F.lit(True))
            return rows.where(shown).select(*schema.names)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def is_bucketed(self, name: str) -> bool:
        """True when the current version of ``name`` is laid out in ticker buckets
        and isn't one of the steps of a load, which the next write replaces whole."""
        state = self._state(name)
        return bool(state and state["buckets"] and "step" not in state)

    def touched_buckets(self, name: str, tickers: DataFrame, key: str = "ticker") -> list[int]:
        """The buckets of table ``name`` that hold ``tickers``."""
        own = ticker_bucket(key, self._state(name)["buckets"])
        return sorted(r[0] for r in tickers.select(own.alias("b")).distinct().collect())

    def upsert_touched(self, name: str, touched: DataFrame, rebuild: Callable[[DataFrame], DataFrame], key: str = "ticker") -> DataFrame:
        """Apply ``rebuild`` to the rows of the buckets holding ``touched``
        tickers and write only those buckets.  ``rebuild(current)`` gets
        the current rows of those buckets (or the whole table when it is not
        bucketed yet, which is then written bucketed) and returns their
        complete new content."""
        if not self.is_bucketed(name):
            return self.overwrite_bucketed(name, rebuild(self.read(name)), key)
        buckets = self.touched_buckets(name, touched, key)
        return self.replace_buckets(name, rebuild(self.read(name, buckets)), buckets, key) if buckets else self.read(name)

    def _write_buckets(self, df: DataFrame, folder: str, buckets: int, key: str) -> dict[str, str]:
        """Write ``df`` by bucket and return the folder of each bucket with rows.

        Each task writes its own rows of every bucket: sorting them there costs
        less than sending the whole table, often wide, through another shuffle."""
        placed = df.withColumn(BUCKET_COLUMN, ticker_bucket(key, buckets))
        self._made.add(folder)
        placed.write.mode("errorifexists").option("compression", "zstd").partitionBy(BUCKET_COLUMN).parquet(folder)
        mark = f"{BUCKET_COLUMN}="
        return {f.removeprefix(mark): f"{folder}/{f}" for f in self._files.folders(folder) if f.startswith(mark)}

    def _new_folder(self, name: str) -> str:
        return f"{self._base(name)}/v-{uuid.uuid4().hex[:12]}"

    def overwrite_bucketed(self, name: str, df: DataFrame, key: str = "ticker") -> DataFrame:
        """Write ``df`` as a new version laid out in ticker hash buckets."""
        made = self._write_buckets(df, self._new_folder(name), self.buckets, key)
        return self._switch(name, df.schema.json(), self.buckets, {b: [f] for b, f in made.items()})

    def replace_buckets(self, name: str, rows: DataFrame, buckets: list[int], key: str = "ticker") -> DataFrame:
        """Replace the ticker ``buckets`` of a bucketed table by ``rows``,
        their complete new content.  Other buckets are neither read nor
        written.  New columns of ``rows`` become columns of the table."""
        self._settle(name)
        state = self._state(name)
        schema = grown_schema(StructType.fromJson(json.loads(state["schema"])), rows.schema)
        made = self._write_buckets(fitted(rows, schema), self._new_folder(name), state["buckets"], key)
        folders = {b: f for b, f in state["folders"].items() if int(b) not in set(buckets)} | {b: [f] for b, f in made.items()}
        return self._switch(name, schema.json(), state["buckets"], folders)

    def replace_in_steps(self, name: str, rows: DataFrame, key: str = "ticker") -> dict[int, dict]:
        """Prepare versions of ``name`` in which ``rows`` replace all rows of
        their ``key`` step by step, in the order of their column ``_from``.

        All steps are written at once: rows that a step adds or replaces carry
        its number.  ``take_step`` then switches to the version of a step."""
        steps = materialize(rows.groupBy(key).agg(F.max("_from").alias("_until")))
        numbers = sorted(r[0] for r in steps.select("_until").distinct().collect())
        if not numbers:
            return {}
        current, last = self.read(name), max(self.versions(name), default=0)
        kept = current.join(ticker_list(steps.select(key)), key, "left_anti").withColumn("_from", F.lit(None).cast("int"))
        made = self._write_buckets(kept.unionByName(rows.select(*kept.columns)), self._new_folder(name), self.buckets, key)
        gone = self._write_buckets(current.join(steps, key).select(*current.columns, "_until"), self._new_folder(name), self.buckets, key)
        final = {b: [f] for b, f in made.items()}
        both = {b: [*final.get(b, []), *([gone[b]] if b in gone else [])] for b in made.keys() | gone.keys()}
        state = {"schema": current.schema.json(), "buckets": self.buckets}
        found = {n: state | {"folders": both, "step": n, "version": last + i} for i, n in enumerate(numbers, 1)}
        found[numbers[-1]] = state | {"folders": final, "version": last + len(numbers)}
        return found

    def _settle(self, name: str) -> None:
        """If a load stopped at a step, write the step's rows by themselves."""
        if "step" in (self._state(name) or {}):
            self.overwrite_bucketed(name, self.read(name))

    def take_step(self, name: str, state: dict) -> None:
        """Make a version prepared by ``replace_in_steps`` the current one.  The
        catalog shows the table again from the last step on."""
        self._files.replace(f"{self._base(name)}/versions/{state['version']}.json", json.dumps(state))
        if "step" in state:
            self._files.replace(f"{self._base(name)}/current.json", json.dumps(state))
        else:
            self._make_current(name, state)

    def empty_files(self, folder: str) -> DataFrame:
        """``path`` of the files in ``folder`` without content, which Spark's
        own readers pass over."""
        return self.spark.createDataFrame([(f,) for f in self._files.empty_files(folder)], "path STRING")

    def append_once(self, name: str, rows: DataFrame, label: str, key: str = "ticker") -> None:
        """Add ``rows`` to a bucketed table, which is created if absent.

        Rows of the same ``label`` are added only once, so a step repeated
        after a failure changes nothing."""
        self._settle(name)
        state = self._state(name) or {"schema": rows.schema.json(), "buckets": self.buckets, "folders": {}}
        folders, start = state["folders"], f"{self._base(name)}/{label}-"
        if any(f.startswith(start) for group in folders.values() for f in group):
            return
        schema = grown_schema(StructType.fromJson(json.loads(state["schema"])), rows.schema)
        made = self._write_buckets(fitted(rows, schema), f"{start}{uuid.uuid4().hex[:12]}", state["buckets"], key)
        self._switch(name, schema.json(), state["buckets"], folders | {b: [*folders.get(b, []), f] for b, f in made.items()})

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it as read
        back from storage, which also cuts the lineage."""
        path = self._new_folder(name)
        self._made.add(path)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self._switch(name, df.schema.json(), 0, {"all": [path]})

    def _register(self, name: str) -> None:
        """Show the current rows under ``name`` in the catalog: as an external
        table, or as a view over the folders of a table in buckets."""
        self._settle(name)
        state, spark = self._state(name), self.spark
        schema = StructType.fromJson(json.loads(state["schema"]))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.', 1)[0]}`")
        qualified = ".".join(f"`{p}`" for p in name.split("."))
        if spark.catalog.tableExists(name):
            kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            if spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} is a table of the catalog's own, which this store must not replace")
            spark.sql(f"DROP {kind} {qualified}")  # an external table's files stay
        if "all" in state["folders"]:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{state['folders']['all'][0]}'")
            return
        # Each write is an external table in buckets.  A view over them shows the
        # current buckets; it names tables, not folders, as sessions may forbid that.
        by_write: dict[str, list[str]] = {}
        for bucket, group in state["folders"].items():
            for folder in group:
                by_write.setdefault(self._written(folder), []).append(bucket)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{WRITES_SCHEMA}`")
        names, parts, shown = ", ".join(f"`{c}`" for c in schema.names), [], []
        for folder, own in by_write.items():
            shown.append(f"{name.replace('.', '_')}_{re.sub('[^a-z0-9]', '_', folder.rsplit('/', 1)[1])}".lower())
            self._register_write(f"`{WRITES_SCHEMA}`.`{shown[-1]}`", folder, schema)
            parts.append(f"SELECT {names} FROM `{WRITES_SCHEMA}`.`{shown[-1]}` WHERE {BUCKET_COLUMN} IN ({', '.join(own)})")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        spark.sql(f"CREATE VIEW {qualified} AS {' UNION ALL '.join(parts) or f'SELECT {nothing} WHERE false'}")
        for table in spark.catalog.listTables(WRITES_SCHEMA, f"{name.replace('.', '_')}_*"):
            if table.name not in shown and re.fullmatch("(v|[a-z]+_[0-9]+)_[0-9a-f]{12}", table.name.removeprefix(f"{name.replace('.', '_')}_")):
                spark.sql(f"DROP TABLE `{WRITES_SCHEMA}`.`{table.name}`")

    def _register_write(self, table: str, folder: str, schema: StructType) -> None:
        """An external table over the buckets of one write."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} ({columns}, {BUCKET_COLUMN} INT) USING parquet PARTITIONED BY ({BUCKET_COLUMN}) LOCATION '{folder}'")
        if self.spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true":
            # Else Spark finds the buckets itself when it reads the table.
            held = " ".join(f"PARTITION ({BUCKET_COLUMN} = {f.rpartition('=')[2]})" for f in self._files.folders(folder) if "=" in f)
            if held:
                self.spark.sql(f"ALTER TABLE {table} ADD {held}")
