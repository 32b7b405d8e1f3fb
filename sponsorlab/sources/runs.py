"""Stored runs of training jobs: models, calibrators and histories.

Runs lie under the session's checkpoint folder, by job and by the folder that the job
read. A run is written to a folder of its own first; then a small pointer file makes it the
current one, so readers never see half a run and older ones stay where they are.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from sponsorlab.session import checkpoint_root
from sponsorlab.sources.files import read_text, write_text

POINTER = "_CURRENT"


def _job_folder(spark: SparkSession, job: str, root: str) -> str:
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "models", job, source)


def store_run(spark: SparkSession, job: str, root: str, make: Callable[[str], None]) -> str:
    """Let ``make`` write a new run into a folder, make it the current one and return the folder."""
    folder = _job_folder(spark, job, root)
    version = f"run-{uuid.uuid4().hex[:12]}"
    make(os.path.join(folder, version))
    write_text(spark, os.path.join(folder, POINTER), version)
    return os.path.join(folder, version)


def stored_run(spark: SparkSession, job: str, root: str, make: Callable[[str], None]) -> str:
    """The folder of the current run; a first one is made if there is none."""
    folder = _job_folder(spark, job, root)
    version = read_text(spark, os.path.join(folder, POINTER))
    return os.path.join(folder, version.strip()) if version else store_run(spark, job, root, make)
