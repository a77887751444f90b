"""Small files and folders on the file system that a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hadoop_path = _at(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that the calling job created in this run."""
    fs, hadoop_path = _at(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that other runs see either whole or not at all."""
    fs, unfinished = _at(spark, f"{path}.tmp")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(unfinished, _at(spark, path)[1])


def read_notes(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and text of every finished note in a folder."""
    fs, hadoop_path = _at(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    notes = {}
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().endswith(".tmp"):
            stream = fs.open(status.getPath())
            notes[status.getPath().getName()] = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
    return notes
