"""Helpers for distributing this package to executors and accessing shared storage from Python workers."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from viewledger.storage import Folder, get_checkpoint_root

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    # A package imported from an archive has already been distributed with `--py-files`.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        root = Folder(spark, get_checkpoint_root(spark))
        folder = root.until_exit("code")
        root.write_bytes(f"{folder}/{folder}.zip", buffer.getvalue())
        sc.addPyFile(f"{root.path}/{folder}/{folder}.zip")
    _shipped_contexts.add(sc)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Hadoop path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"
