"""List files in storage and normalize recorded paths so they can be compared with the listing."""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, substr, when
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.events import has
from tillhouse.schemas import STORED_FILE_SCHEMA
from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize

# Metadata that writers and table formats store alongside data files: markers, logs, manifests and checksums.
_METADATA_FILE_PATTERN = r"/(?:_spark_metadata|_delta_log|metadata)/|/(?:_SUCCESS|_history\.json|_(?:common_)?metadata|\.[^/]*\.crc)$"
_URI_SCHEME_PATTERN = r"^[A-Za-z][\w+.-]*:/"


def list_storage(spark: SparkSession, root: str) -> DataFrame:
    """List the qualified path, size and modification time of every file under ``root`` without opening any.

    Includes empty and hidden files. Spark's readers skip those, so tasks list the directories directly, breadth-first.
    """
    root_path = Location(spark, root).absolute_path()
    schema = to_arrow_schema(STORED_FILE_SCHEMA)
    root_uri = urlsplit(root_path)
    uri_prefix = (
        f"{root_uri.scheme}://{root_uri.netloc}"
        if root_uri.netloc
        else f"{root_uri.scheme}:"
    )

    # Nested so that executors don't need this package installed. Directories are returned with a null size.
    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(
            f"{root_uri.scheme.replace('s3a', 's3')}://{root_uri.netloc}/"
        )
        base_path = base_path.rstrip("/")
        for directory in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            infos = filesystem.get_file_info(
                fs.FileSelector(base_path + directory.removeprefix(uri_prefix))
            )
            paths = [uri_prefix + info.path.removeprefix(base_path) for info in infos]
            yield pa.record_batch(
                [paths, [info.size for info in infos], [info.mtime for info in infos]],
                schema,
            )

    level_dfs = []
    directories_df = create_dataframe(spark, [(root_path,)], "file_path string")
    while not directories_df.isEmpty():
        level_dfs.append(
            materialize(directories_df.mapInArrow(list_directories, STORED_FILE_SCHEMA))
        )
        directories_df = (
            level_dfs[-1]
            .where(~has("size_bytes"))
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return reduce(DataFrame.union, level_dfs).where(has("size_bytes"))


def qualify_path(spark: SparkSession, path: ColumnOrName, root: str) -> Column:
    """Normalize ``path`` to match :func:`list_storage`. Paths without a scheme use the file system of ``root``."""
    path = as_column(path)
    root_uri = urlsplit(Location(spark, root).absolute_path())
    qualified = (
        when(path.rlike(_URI_SCHEME_PATTERN), path)
        .when(
            path.startswith("/"),
            concat(lit(f"{root_uri.scheme}://{root_uri.netloc}"), path),
        )
        .otherwise(concat(lit(f"{Location(spark, '.').absolute_path()}/"), path))
    )
    if root_uri.scheme.startswith("s3"):
        qualified = regexp_replace(qualified, "^s3[an]?:", f"{root_uri.scheme}:")
    if root_uri.netloc:
        qualified = regexp_replace(
            qualified,
            f"^({root_uri.scheme}):(?:/(?!/)|///)",
            f"$1://{root_uri.netloc}/",
        )
    return regexp_replace(
        regexp_replace(qualified, r"^(\w+):///", "$1:/"), r"(?<!:)/(?:\.?/)+", "/"
    )


def is_metadata_file(path: ColumnOrName, root: str) -> Column:
    """Return whether a file under the qualified ``root`` is metadata, which is required but not listed in snapshots."""
    return substr(as_column(path), lit(len(root.rstrip("/")) + 1)).rlike(
        _METADATA_FILE_PATTERN
    )
