"""File operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 2**20
CONCAT_CAPABILITY = "fs.capability.paths.concat"
# Maps Hadoop URI schemes to their PyArrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so other libraries and machines resolve it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``qualify_path`` URI, as Python tasks cannot use Hadoop's API."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, except those Spark treats as hidden. A missing folder gives ``[]``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


@dataclass(frozen=True)
class CreatedFile:
    """A handle to a file that this run created and can therefore safely delete."""

    spark: SparkSession
    path: str

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, False)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> CreatedFile:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    if exists(spark, path):
        raise FileExistsError(path)
    write_folder_atomically(spark, path, write)
    return CreatedFile(spark, path)


def write_merged_file(
    spark: SparkSession, path: str, write_parts: Callable[[str], Sequence[str]]
) -> None:
    """Merge part files into one file. ``write_parts`` writes them to a new folder and returns their names in order.

    Uses native concat where supported, which copies no data on HDFS, and streams the parts otherwise. The merged
    file is then renamed to ``path``, so an existing file stays intact until it is replaced.
    """
    hadoop, (fs, destination) = spark._jvm.org.apache.hadoop, _resolve_hadoop_path(
        spark, path
    )
    if fs.isDirectory(destination):
        raise IsADirectoryError(path)
    # Use the raw local file system to avoid leaving a checksum file next to the output.
    fs = fs.getRawFileSystem() if fs.getScheme() == "file" else fs
    with temporary_folder(
        spark, fs.makeQualified(destination).getParent().toString()
    ) as temp_folder:
        parts_folder = f"{temp_folder}/parts"
        merged_path, *part_paths = (
            hadoop.fs.Path(f"{parts_folder}/{name}")
            for name in ("_whole", *write_parts(parts_folder))
        )
        non_empty_parts = [
            part for part in part_paths if fs.getFileStatus(part).getLen()
        ]
        if fs.hasPathCapability(merged_path, CONCAT_CAPABILITY):
            fs.create(merged_path).close()
            fs.concat(
                merged_path, _to_java_array(spark, hadoop.fs.Path, non_empty_parts)
            )
        else:
            with closing(fs.create(merged_path)) as target:
                for part in non_empty_parts:
                    with closing(fs.open(part)) as source:
                        hadoop.io.IOUtils.copyBytes(source, target, COPY_BUFFER_BYTES)
        # If FileSystem.rename will not overwrite the file, fall back to FileContext, which replaces it in one step.
        if not fs.rename(merged_path, destination):
            file_context = hadoop.fs.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            rename_enum = getattr(hadoop.fs, "Options$Rename")
            file_context.rename(
                merged_path,
                destination,
                _to_java_array(spark, rename_enum, [rename_enum.OVERWRITE]),
            )


def _to_java_array(spark: SparkSession, kind, items: Sequence):
    array = spark.sparkContext._gateway.new_array(kind, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array


def write_folder_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Create ``folder`` atomically unless it exists. ``write`` fills a hidden staging folder, which is then renamed."""
    if exists(spark, folder):
        return
    staging_path = f"{folder.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    write(staging_path)
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, folder)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(
            f"cannot rename {staging_path} to {folder}; is another job writing there?"
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
