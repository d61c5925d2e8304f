"""What a job has finished, kept between its runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class ProgressRecord:
    """The newest state of a job: numbered JSON files in a folder, of which the last one counts.

    A state is written beside the folder's states and then renamed, so readers find the old state or the
    new one, never half of it. Each number can be taken only once, so of two jobs that go on from the
    same state the second one fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._read_text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        self.folder = self._path(folder)
        self._fs = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self) -> int:
        if not self._fs.exists(self.folder):
            return 0
        names = [f.getPath().getName() for f in self._fs.listStatus(self.folder)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def read(self) -> dict | None:
        """The newest state; None before the first one."""
        n = self._newest()
        if not n:
            return None
        stream = self._fs.open(self._path(self.folder, f"{n}.json"))
        try:
            return json.loads(self._read_text(stream, "UTF-8"))
        finally:
            stream.close()

    def update(self, change: Callable[[dict | None], dict]) -> None:
        """Commit what ``change`` makes of the newest state, again if another job has committed meanwhile."""
        while True:
            n = self._newest()
            state = change(self.read())
            if self._newest() == n and self._take(n + 1, state):
                return

    def commit(self, state: dict) -> None:
        n = self._newest() + 1
        if not self._take(n, state):
            raise RuntimeError(f"state {n} of {self.folder} exists already: another run has gone on from the same state")

    def remove(self, folder: str) -> None:
        """Delete a folder of intermediate rows that the calling run has made itself."""
        self._fs.delete(self._path(folder), True)

    def _take(self, n: int, state: dict) -> bool:
        staged, final = self._path(self.folder, f"{n}-{uuid.uuid4().hex}.tmp"), self._path(self.folder, f"{n}.json")
        out = self._fs.create(staged, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        return not self._fs.exists(final) and self._fs.rename(staged, final)
