"""Finished folders take their place by a rename, so readers never see half-written output.

On HDFS and local disks a rename is one step. An object store copies instead; there,
point outputs that are read while they change at a file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def staging_path(target: str) -> str:
    """A new folder beside ``target``; its leading underscore hides it from Spark's readers."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_writing-{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path, files = _file_system(spark, path)
    return files.exists(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    source_path, files = _file_system(spark, source)
    target_path, _ = _file_system(spark, target)
    if files.exists(target_path) or not files.rename(source_path, target_path):
        raise FileExistsError(f"cannot move {source} to {target}")


def put_in_place(spark: SparkSession, staged: str, target: str) -> None:
    """Make a finished folder the content of ``target``; an earlier one moves aside and is kept."""
    target = target.rstrip("/")
    if exists(spark, target):
        parent, _, name = target.rpartition("/")
        move(spark, target, f"{parent}/_replaced-{name}-{uuid.uuid4().hex[:12]}")
    else:
        target_path, files = _file_system(spark, target)
        files.mkdirs(target_path.getParent())
    move(spark, staged, target)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in ``path``; none if it does not exist."""
    jvm_path, files = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(jvm_path)] if files.exists(jvm_path) else []


def bytes_of(spark: SparkSession, files: list[str]) -> int:
    """Size of the files that a DataFrame lists as its input."""
    total = 0
    for file in files:
        jvm_path, system = _file_system(spark, spark._jvm.java.net.URI(file))
        total += system.getFileStatus(jvm_path).getLen()
    return total


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: readers see the old text or the new one."""
    jvm_path, files = _file_system(spark, path)
    staged, _ = _file_system(spark, staging_path(path))
    files.mkdirs(jvm_path.getParent())
    out = files.create(staged)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(staged, jvm_path, options)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or none if it does not exist."""
    jvm_path, files = _file_system(spark, path)
    if not files.exists(jvm_path):
        return None
    stream = files.open(jvm_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
