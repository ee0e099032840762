"""A document store written through Spark's data source interface, where a load shows as a whole or not at all.

Every task attempt writes a file of its own.  Once all tasks are done, one
small file under ``loads`` names the files that make up the load, and readers
follow only those.  So a failed or repeated attempt leaves files that nobody
reads, a load that fails for good changes nothing, and a load written again
under its id takes the place of the first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from bazaar.sources.store import store_folder

DOCUMENTS = "_index string, _id string, _source string"


@dataclass
class Written(WriterCommitMessage):
    """The file that a task attempt finished."""

    file: str


class LoadWriter(DataSourceArrowWriter):
    def __init__(self, root: str, load_id: str):
        self.root, self.load_id = root, load_id

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, folder = store_folder(self.root)
        files.create_dir(f"{folder}/documents", recursive=True)
        name, out = f"documents/{uuid.uuid4().hex}.parquet", None
        try:
            for batch in batches:
                out = out or pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=files)
                out.write_batch(batch)
        finally:
            if out:
                out.close()
        return Written(name if out else "")

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = store_folder(self.root)
        files.create_dir(f"{folder}/loads", recursive=True)
        unfinished = f"{folder}/{uuid.uuid4().hex}.unfinished"
        with files.open_output_stream(unfinished) as out:
            out.write(json.dumps({"files": [m.file for m in messages if m and m.file]}).encode())
        files.move(unfinished, f"{folder}/loads/{quote(self.load_id, safe='')}.json")

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what finished tasks of this load wrote; no reader knows of it."""
        files, folder = store_folder(self.root)
        for message in messages:
            if message and message.file:
                files.delete_file(f"{folder}/{message.file}")


class DocumentStore(DataSource):
    """``df.write.format("document_store").option("load_id", ...).mode("append").save(root)``"""

    @classmethod
    def name(cls) -> str:
        return "document_store"

    def writer(self, schema: StructType, overwrite: bool) -> LoadWriter:
        return LoadWriter(self.options["path"], self.options["load_id"])


def write_load(documents: DataFrame, root: str, load_id: str) -> None:
    """Write ``documents`` (_index, _id, _source) to the store at ``root`` as the load ``load_id``."""
    documents.sparkSession.dataSource.register(DocumentStore)
    columns = [c.split()[0] for c in DOCUMENTS.split(", ")]
    documents.select(columns).write.format("document_store").option("load_id", load_id).mode("append").save(root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The documents of all complete loads."""
    files, folder = store_folder(root)
    loads = files.get_file_info(fs.FileSelector(f"{folder}/loads", allow_not_found=True))
    names = [n for load in loads for n in json.loads(files.open_input_stream(load.path).read())["files"]]
    return spark.read.schema(DOCUMENTS).parquet(*(f"{root}/{n}" for n in names)) if names else spark.createDataFrame([], DOCUMENTS)
