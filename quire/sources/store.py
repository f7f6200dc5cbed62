"""Published output tables that are replaced atomically.

Each write lands in a new version folder; a small pointer file names the
current version; it is replaced last, by a rename. A reader resolves the pointer, so it
sees either the old or the new rows, never a mix, and a rerun after a stop
part-way simply publishes a fresh version. Old versions are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers find either the old or the new text, also after a stop."""
    fresh = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, fresh, text)
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    old, new = (jvm.org.apache.hadoop.fs.Path(name) for name in (path, fresh))
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_fs(spark, path)[0].getUri(), spark._jsc.hadoopConfiguration())
    files.rename(new, old, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, hpath = _fs(spark, path)
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath) if status.isDirectory())


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table_dir`` and make it current."""
    spark = df.sparkSession
    version = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    replace_text(spark, f"{table_dir.rstrip('/')}/{POINTER}", version)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    return read_text(spark, f"{table_dir.rstrip('/')}/{POINTER}")


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(version)


def publish_and_read(df: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``df`` and return the published rows read back.

    Reading back cuts the lineage, and later joins see the real file size.
    """
    return df.sparkSession.read.parquet(publish(df, table_dir))
