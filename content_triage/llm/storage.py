"""Tables that an operator writes between its steps."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from content_triage.workspace import work_dir

#: Spark removes the shuffle files of a query as soon as it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The new folder that each table was written to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The tables written since the innermost call of ``in_one_table``.
_written_since: ContextVar[list[DataFrame] | None] = ContextVar("written_since", default=None)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def _written(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    # Later steps read the table, so the disk need not hold the shuffles of all steps at once.
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on lost executors."""
    path = work_dir(df.sparkSession, name)
    table = _written(df, path)
    _folders[table] = path
    since = _written_since.get()
    if since is not None:
        since.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            _remove(table.sparkSession, path)


def in_one_table(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, stored. All tables that it stored on the way are removed."""
    made: list[DataFrame] = []
    token = _written_since.set(made)
    try:
        result = make()
    finally:
        _written_since.reset(token)
    table = stored(result, name)
    discard(*made)
    return table


class Versions:
    """Stores a table that is made anew from its last version again and again. Two new
    folders take the versions in turn, so only the last two are on disk."""

    def __init__(self, spark: SparkSession, name: str):
        self._paths = [work_dir(spark, name), work_dir(spark, name)]

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back, in place of the version before the last."""
        self._paths.reverse()
        return _written(df, self._paths[0], "overwrite")
