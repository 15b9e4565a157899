"""Write-once tables for streaming micro-batches.

Every write goes to a fresh attempt folder and is committed by a marker file
once complete; nothing is overwritten or deleted. Structured Streaming
re-runs a failed micro-batch with the same batch id: a batch id (or version)
that already has a committed attempt is skipped, an uncommitted attempt is
simply ignored by readers, so every batch lands exactly once.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

_COMMIT = "_COMMITTED"


class _Folders:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """Committed attempt folder per number (version or batch id)."""
        jvm, fs = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number, _, _ = name[1:].partition("-")
            if name.startswith("v") and number.isdigit():
                folder = f"{self.path}/{name}"
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMMIT}")):
                    found[int(number)] = max(found.get(int(number), folder), folder)
        return found

    def begin(self, number: int) -> str:
        return f"{self.path}/v{number:012d}-{uuid.uuid4().hex}"

    def commit(self, spark: SparkSession, folder: str) -> None:
        jvm, fs = self._fs(spark)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMMIT}"), False).close()


class VersionedTable(_Folders):
    """Numbered, committed versions of one table under ``path``."""

    def committed_version(self, spark: SparkSession) -> Optional[int]:
        versions = self.committed(spark)
        return max(versions) if versions else None

    def is_done(self, spark: SparkSession, version: int) -> bool:
        current = self.committed_version(spark)
        return current is not None and version <= current

    def read(self, spark: SparkSession, part: str = "rows") -> DataFrame:
        versions = self.committed(spark)
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return spark.read.parquet(f"{versions[max(versions)]}/{part}")

    def write_part(self, df: DataFrame, attempt: str, part: str = "rows") -> DataFrame:
        """Write one part of an attempt (from ``begin``) and return it as written."""
        path = f"{attempt}/{part}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)


class BatchStore(_Folders):
    """Rows received per micro-batch, one committed folder per batch id."""

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Store a batch once; a batch id stored before keeps its first committed rows."""
        spark = df.sparkSession
        done = self.committed(spark).get(batch_id)
        if done is not None:
            return done
        folder = self.begin(batch_id)
        df.write.mode("errorifexists").parquet(f"{folder}/rows")
        self.commit(spark, folder)
        return folder

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.committed(spark)[batch_id]}/rows")

    def read_all(self, spark: SparkSession) -> DataFrame:
        folders = self.committed(spark)
        if not folders:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return spark.read.parquet(*[f"{f}/rows" for f in folders.values()])
