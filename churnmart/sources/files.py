"""Moving finished files into a stored table, on any file system that Spark can write."""

from __future__ import annotations

from pyspark.sql import SparkSession


def move_files(spark: SparkSession, source: str, target: str) -> int:
    """Move the data files under ``source`` to the same places under ``target``; returns how many.

    File names are unique, so nothing is replaced, and a repeated call moves only what is left.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    root = fs.makeQualified(path(source)).toString()
    found, names = fs.listFiles(path(source), True), []
    while found.hasNext():
        name = found.next().getPath().toString().removeprefix(root)
        if name.rsplit("/", 1)[-1].startswith("part-"):
            names.append(name)
    for name in names:
        to = path(target + name)
        fs.mkdirs(to.getParent())
        if not fs.rename(path(source + name), to):
            raise OSError(f"could not move {source}{name} to {target}")
    return len(names)
