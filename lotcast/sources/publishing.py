"""The write-then-publish commit protocol used to replace all of the library's outputs.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failure mid-write loses the output.
Instead, Spark writes a draft under ``_drafts``, which is renamed into place only once complete. Renames are recorded in
a write-ahead log so that the next writer can finish an interrupted commit. Nothing is deleted: replaced data is
archived under ``_replaced``, which no job reads. Both directories are siblings of the output.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from lotcast.errors import LotcastError, MissingInputError
from lotcast.sources import storage

_METADATA_FILE = "_notes.json"


class OutputDirectory:
    """A plain output directory that any tool can read. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def beside(self, sibling_dir: str) -> str:
        """Return this output's subdirectory within a sibling working directory."""
        parent, name = posixpath.split(self.path)
        return posixpath.join(parent, sibling_dir, name)

    def exists(self) -> bool:
        """Return whether a write has been committed to this directory."""
        return storage.exists(self.spark, f"{self.path}/{_METADATA_FILE}")

    def notes(self) -> dict[str, Any]:
        """Read the output's metadata, raising ``MissingInputError`` if nothing has been published."""
        if not self.exists():
            raise MissingInputError(
                f"Nothing has been published at {self.path}; run the job that writes it first."
            )
        return json.loads(
            storage.read_text(self.spark, f"{self.path}/{_METADATA_FILE}")
        )

    def new_draft(self) -> str:
        """Generate a unique path for a draft directory."""
        return f"{self.beside('_drafts')}/{uuid.uuid4().hex}"

    def publish(self, draft_dir: str, metadata: Mapping[str, Any]) -> None:
        """Replace the entire output with a completed draft and its metadata."""
        if not self.exists() and storage.glob_paths(self.spark, self.path, "*"):
            raise LotcastError(
                f"{self.path} holds files that no job has published, so it isn't replaced."
            )
        storage.write_text_atomically(
            self.spark,
            f"{draft_dir}/{_METADATA_FILE}",
            json.dumps(metadata, ensure_ascii=False, indent=1),
        )
        self.swap_in(draft_dir, [""])

    def swap_in(self, draft_dir: str, subpaths: Iterable[str]) -> None:
        """Replace the output's ``subpaths`` with those of a completed draft, removing any that the draft lacks."""
        self.resume()
        archive_dir = f"{self.beside('_replaced')}/{posixpath.basename(draft_dir)}"
        new_dir, output_dir, archive_dir = (
            storage.qualify_path(self.spark, path)
            for path in (draft_dir, self.path, archive_dir)
        )
        renames = [
            (f"{src}/{subpath}", f"{dst}/{subpath}")
            for subpath in subpaths
            for src, dst in ((output_dir, archive_dir), (new_dir, output_dir))
        ]
        pending_renames = [
            rename for rename in renames if storage.exists(self.spark, rename[0])
        ]
        storage.write_text_atomically(
            self.spark, self._renames, json.dumps(pending_renames)
        )
        self.resume()

    def resume(self) -> None:
        """Apply pending renames from the write-ahead log. Writers must call this before using the existing output."""
        if storage.exists(self.spark, self._renames):
            for source, target in json.loads(
                storage.read_text(self.spark, self._renames)
            ):
                if not storage.exists(self.spark, target):
                    storage.move(self.spark, source, target)
            storage.move(
                self.spark,
                self._renames,
                f"{self.beside('_replaced')}/{uuid.uuid4().hex}.json",
            )

    @property
    def _renames(self) -> str:
        return f"{self.beside('_drafts')}/renames.json"
