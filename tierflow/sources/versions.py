"""A small JSON document that is updated atomically by writing each version to a new, numbered file."""

import json
import posixpath

from pyspark.sql import SparkSession

from tierflow.sources.files import FileSystem

# Group the version files so that finding the latest lists only one subfolder, however many versions exist.
_VERSIONS_PER_FOLDER = 1000


class VersionPointer:
    """The latest `value` published in `folder` and its version `number`; an empty dict and 0 if there is none."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self.number, self.value = 0, {}
        for subfolder in reversed(self._files.glob(f"{folder}/[0-9]*")):
            if latest_path := self._files.last(f"{subfolder}/*.json"):
                self.number = int(posixpath.basename(latest_path).removesuffix(".json"))
                self.value = json.loads(self._files.read_text(latest_path))
                break

    def publish(self, value: dict) -> None:
        """Commit the next version. Raise `FileExistsError` if another writer has already committed it."""
        next_version = self.number + 1
        path = f"{self._folder}/{next_version // _VERSIONS_PER_FOLDER:07d}/{next_version:010d}.json"
        self._files.create_text(path, json.dumps(value))
        self.number, self.value = next_version, value

    def earlier_files(self) -> list[str]:
        return self._files.glob(f"{self._folder}/[0-9]*/*.json")[:-1]
