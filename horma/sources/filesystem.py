"""Directory listing and marker file utilities for any file system that Spark can write to."""

import os
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_CAN_CONCATENATE = "fs.capability.paths.concat"


class Folder:
    """A directory or file path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(os.fspath(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._location.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of path components below the root."""
        return self._location.depth()

    @property
    def modified_at(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    @property
    def parent(self) -> "Folder":
        return Folder(self._spark, self._location.getParent().toString())

    @property
    def size(self) -> int:
        return self._files.getFileStatus(self._location).getLen()

    @property
    def is_folder(self) -> bool:
        return self._files.isDirectory(self._location)

    @property
    def mounted_path(self) -> str | None:
        """The local OS path for a `file:` URI, or None for any other scheme."""
        uri = self._location.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def make_temporary(self) -> Callable[[], None]:
        """Create this directory and mark it for deletion on application exit.

        The path must not already exist. Returns a cleanup function that deletes it early.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        return self._until_exit()

    def _until_exit(self) -> Callable[[], None]:
        self._files.deleteOnExit(self._location)

        def cleanup() -> None:
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)

        return cleanup

    def move_to(self, target: "Folder") -> None:
        """Move this directory or file to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def replace_file(self, target: "Folder") -> None:
        """Atomically rename this file to `target`, overwriting any existing file."""
        # Hadoop's local rename isn't atomic, but unlike os.replace it handles checksum files.
        if self.mounted_path and not target.parent.holds(
            f".{target._location.getName()}.crc"
        ):
            os.replace(self.mounted_path, target.mounted_path)
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        rename_options = gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._location, target._location, rename_options)

    def concatenate(self, parts: Sequence["Folder"]) -> None:
        """Concatenate `parts` into a new file at this path. The source files may be deleted."""
        if parts and self._files.hasPathCapability(self._location, _CAN_CONCATENATE):
            staged_paths = self._spark.sparkContext._gateway.new_array(
                self._path_class, len(parts)
            )
            self._files.create(self._location, False).close()
            for index, part in enumerate(parts):
                part.move_to(staged_part := Folder(self._spark, f"{self.path}-{index}"))
                staged_paths[index] = staged_part._location
            self._files.concat(self._location, staged_paths)
            return
        with closing(self._files.create(self._location, False)) as output_stream:
            for part in parts:
                with closing(self._files.open(part._location)) as input_stream:
                    input_stream.transferTo(output_stream)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._location, name)


def temporary_checkpoint(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Checkpoint a DataFrame to a new directory that is deleted on application exit.

    Returns the checkpointed DataFrame and a cleanup function that deletes the directory early.
    """
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df, Folder(rows.sparkSession, path)._until_exit()
