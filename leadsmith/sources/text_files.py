"""Write lines to one text file per partition key, with support for high-cardinality keys."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from leadsmith.functions.sql import ident, literal
from leadsmith.sources.folders import exists, mounted_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each group to a temporary file, then atomically rename it to a fixed name so task retries are idempotent."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
    )
    file_count = 0
    for partition_dir, partition_rows in groupby(rows, itemgetter(0)):
        temp_path = Path(root, partition_dir, f".{uuid.uuid4().hex}")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("wb") as file:
            file.writelines(map(itemgetter(1), partition_rows))
        temp_path.replace(temp_path.with_name("part-00000.txt"))
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def write_text_files(
    lines_df: DataFrame,
    keys: Sequence[str],
    sort_column: str,
    location: str,
    num_partitions: int,
) -> None:
    """Write the ``text`` column to a new location, with one file per ``<key>=<value>/...`` partition.

    On a mounted file system, Hadoop without its native library spawns a process for every file and
    directory it creates. To avoid this, tasks write the files directly, unless keys would need escaping.
    """
    spark = lines_df.sparkSession
    column_types = dict(lines_df.dtypes)
    sorted_df = lines_df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, sort_column
    )
    root = mounted_path(spark, location)
    if (
        root is None
        or exists(spark, location)
        or any(column_types[key] not in ("int", "bigint") for key in keys)
    ):
        sorted_df.select(*keys, "text").write.partitionBy(*keys).text(
            location, lineSep="\n"
        )
        return
    partition_exprs = (
        f"concat({literal(f'{key}=')}, coalesce(string({ident(key)}), '{_NULL_PARTITION_VALUE}'))"
        for key in keys
    )
    output_df = sorted_df.selectExpr(
        f"concat_ws('/', {', '.join(partition_exprs)}) AS folder",
        "binary(concat(coalesce(text, ''), char(10))) AS line",
    )
    Path(root).mkdir(parents=True)
    output_df.mapInArrow(partial(_write_files, root), "files long").collect()
    Path(root, "_SUCCESS").touch()
