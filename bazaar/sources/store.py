"""Sending rows to an external store from a fixed number of partitions.

Spark turns each row into a JSON document.  The store client is opened once
per partition on the executor, takes the partition's documents in bounded
batches, and is closed; the job returns how many each partition sent and how
many failed.  The partition count caps the connections open to the store.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system and folder of a path or URI (``file:``, ``hdfs:``, ``s3:``, ...)."""
    # Spark reports local folders as file:/path and S3 as s3a://.
    uri = root.replace("s3a://", "s3://", 1) if root.startswith("s3a://") else root
    uri = "file:///" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri
    return fs.FileSystem.from_uri(uri)


class FolderStore:
    """A store client writing each partition's documents as one JSON-lines file.

    Stands in for a search index or key/value store reachable from every
    executor.  ``root`` is a path or URI (``file:``, ``hdfs:``, ``s3:``, ...)
    on shared storage.  A retried task rewrites its own file, so a retry never
    doubles documents.
    """

    def __init__(self, root: str, partition: int):
        files, folder = store_folder(root)
        files.create_dir(folder, recursive=True)
        self._out = files.open_output_stream(f"{folder}/part-{partition:05d}.jsonl")

    def send(self, documents: list[str]) -> int:
        self._out.write("".join(d + "\n" for d in documents).encode("utf-8"))
        return 0

    def close(self) -> None:
        self._out.close()


def folder_store(root: str) -> Callable[[int], FolderStore]:
    """A client factory for ``send_partitions`` writing under ``root``."""
    return lambda partition: FolderStore(root, partition)


def _refused(client, documents: list[str], attempts: int, wait: float) -> int:
    """Send one batch, again after each error with doubled waits; how many of its documents the store did not take."""
    for attempt in range(attempts):
        try:
            return client.send(documents)
        except Exception:  # whatever a store's client raises, the batch is tried again
            if attempt + 1 < attempts:
                time.sleep(wait * 2**attempt)
    return len(documents)


def send_partitions(
    df: DataFrame,
    open_client: Callable[[int], object],
    partitions: int = 16,
    batch_rows: int = 1000,
    attempts: int = 5,
    wait: float = 1.0,
) -> DataFrame:
    """Send every row of ``df`` as a JSON document from ``partitions`` tasks, one client each.

    ``open_client(partition_id)`` returns an object with ``close()`` and
    ``send(documents) -> number refused``, which raises when a whole batch
    did not get through.  Such a batch of up to ``batch_rows`` documents is sent
    up to ``attempts`` times, then counted as failed, so a store should
    replace documents by their id.  Returns one row per partition: partition,
    sent, failed.
    """

    def _send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        client = open_client(pid)
        total = failed = 0
        try:
            for b in batches:
                for start in range(0, len(b), batch_rows):
                    documents = b["document"].iloc[start:start + batch_rows].tolist()
                    total += len(documents)
                    failed += _refused(client, documents, attempts, wait)
        finally:
            client.close()
        yield pd.DataFrame({"partition": [pid], "sent": [total - failed], "failed": [failed]})

    documents = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("document"))
    return documents.repartition(partitions).mapInPandas(_send, "partition int, sent bigint, failed bigint")
