"""Storage utilities for any file system Spark supports: local paths, ``hdfs://``, ``s3a://`` and so on."""

import json
import re
import uuid
from collections.abc import Callable
from contextlib import closing, suppress
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

# Metadata, staging and backup paths that Spark, Hadoop and this library create alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_replaced|_incoming-\w+|\.spark-staging-.*|\..*\.crc"
)


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to ``folder``, ignoring its trailing slashes."""
    return "/".join([str(folder).rstrip("/"), *parts])


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an S3-compatible store. Unset values fall back to the cluster configuration.

    A custom endpoint enables path-style access, which self-hosted stores expect.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def settings(self, location: str | None = None) -> dict[str, str]:
        """Return Hadoop settings for the location's bucket, or for all buckets if no location is given."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": "true" if self.endpoint else None,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        prefix = "fs.s3a"
        if overrides and location is not None:
            uri = urlsplit(str(location))
            if uri.scheme != "s3a":
                raise ValueError(
                    f"Object store settings need an s3a:// location, got {location}"
                )
            prefix = f"fs.s3a.bucket.{uri.netloc}"
        return {f"{prefix}.{name}": value for name, value in overrides.items()}

    def attach(self, spark: SparkSession, location: str) -> None:
        """Apply these settings to the location's bucket, for tables and saved models. Call before first access."""
        for name, value in self.settings(location).items():
            spark.sparkContext._jsc.hadoopConfiguration().set(name, value)


DEFAULT_STORE_CONFIG = ObjectStoreConfig()


def build_s3_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> dict[str, str]:
    """Build session settings that make one ``ObjectStoreConfig`` the default for all ``s3a://`` locations."""
    settings = ObjectStoreConfig(endpoint, access_key, secret_key).settings()
    return {f"spark.hadoop.{name}": value for name, value in settings.items()}


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the dataset at the location has a ``_SUCCESS`` marker."""
    return exists(spark, join_path(location, "_SUCCESS"))


def list_complete_datasets(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the datasets directly under ``folder`` that have a ``_SUCCESS`` marker."""
    return [
        marker.getPath().getParent().getName()
        for marker in _glob(spark, join_path(folder, "*", "_SUCCESS"))
    ]


def list_hidden_files(spark: SparkSession, location: str) -> list[str]:
    """List files and folders at or below a location that Spark skips because their names start with ``_`` or ``.``.

    Empty files and known metadata, staging and backup paths are excluded.
    """
    candidates = [status for status in _glob(spark, location) if status.isFile()]
    level_glob = str(location)
    while len(_glob(spark, join_path(level_glob, "*"))):
        candidates += _glob(spark, join_path(level_glob, "[_.]*"))
        level_glob = join_path(level_glob, "{[!_.]*,_*=*}")
    hidden_paths = []
    for status in candidates:
        name = status.getPath().getName()
        is_skipped = name.startswith(".") or (name.startswith("_") and "=" not in name)
        if (
            is_skipped
            and not _METADATA_FILE_PATTERN.fullmatch(name)
            and (status.isDirectory() or status.getLen())
        ):
            hidden_paths.append(status.getPath().toString())
    return sorted(hidden_paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    destination = _resolve_hadoop_path(spark, target)[1]
    file_system.mkdirs(file_system.makeQualified(destination).getParent())
    if file_system.exists(destination) or not file_system.rename(path, destination):
        raise OSError(f"Could not move {source} to {target}")


def replace_folder(
    spark: SparkSession, location: str, write_fn: Callable[[str], None]
) -> None:
    """Write a table or model, replacing any previous version. ``write_fn`` receives a path that does not exist yet.

    The previous version stays readable until the new one is fully staged. It is then moved to ``_replaced``
    in the same parent folder, where it can be restored or deleted when no longer needed.
    """
    if not exists(spark, location):
        write_fn(location)
        return
    parent, name = to_uri(spark, location).rsplit("/", 1)
    attempt_id = uuid.uuid4().hex
    staging_path = join_path(parent, f"_incoming-{attempt_id}")
    write_fn(staging_path)
    move(spark, location, join_path(parent, REPLACED_FOLDER, f"{name}-{attempt_id}"))
    move(spark, staging_path, location)
    spark.catalog.refreshByPath(location)


def to_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location to a fully qualified URI, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_checkpoint(spark: SparkSession, location: str, content: object) -> None:
    """Write a small JSON checkpoint. A backup is written first, so an interruption leaves one copy intact."""
    for checkpoint_file in (f"{location}.spare", location):
        file_system, path = _resolve_hadoop_path(spark, checkpoint_file)
        with closing(file_system.create(path, True)) as stream:
            stream.write(json.dumps(content).encode())


def read_checkpoint(spark: SparkSession, location: str) -> Any:
    """Return the value last saved by ``write_checkpoint``, or None if there is no valid checkpoint or backup."""
    for checkpoint_file in (location, f"{location}.spare"):
        file_system, path = _resolve_hadoop_path(spark, checkpoint_file)
        if file_system.exists(path) and file_system.getFileStatus(path).getLen():
            with closing(file_system.open(path)) as stream, suppress(
                json.JSONDecodeError
            ):
                return json.loads(bytes(stream.readAllBytes()))
    return None


def _glob(spark: SparkSession, pattern: str) -> list[JavaObject]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
