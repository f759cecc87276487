"""Model constants and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Key columns. A league id lives for one season, but every key also carries the year so
# that two seasons of one league can never mix.
LEAGUE = "_league_id"
YEAR = "_year"
WEEK = "_matchup_week"
TS = "_ingested_ts"
LY = [LEAGUE, YEAR]
LYW = [LEAGUE, YEAR, WEEK]
LYWR = [LEAGUE, YEAR, WEEK, "roster_id"]
LYR = [LEAGUE, YEAR, "roster_id"]


@dataclass(frozen=True)
class RankingWeights:
    """Weights of the power-ranking model.

    ``bench_weight``: share of bench points counted in roster strength.
    ``strength_weight`` / ``efficiency_weight``: mix of the strength percentile and the
    manager efficiency in the weekly power score (both given explicitly, because
    ``1 - 0.85`` is not ``0.15`` in floating point).
    ``smoothing`` / ``history``: weight of the new week and of the previous smoothed
    score in the exponential moving average.
    ``outcome_threshold``: score percentile from which a result counts as deserved.
    ``top_k``: number of top scorers listed per roster-week.
    """

    bench_weight: float = 0.2
    strength_weight: float = 0.85
    efficiency_weight: float = 0.15
    smoothing: float = 0.3
    history: float = 0.7
    outcome_threshold: float = 0.5
    top_k: int = 3
    decay: float = 0.9
    rookie_years_exp: int = 1


DEFAULT_WEIGHTS = RankingWeights()


# Bumped whenever a stored table's layout changes, so old tables are never mixed in.
LAYOUT_VERSION = 3

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh private folder (used as its checkpoint folder too); a cluster session
    without it is an error, since a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="huddle-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in full for it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(at)


def file_system(path: str):
    """The file system that holds ``path`` as Python tasks see it, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def dataset_root(spark: SparkSession, source: str) -> str:
    """Folder holding the tables derived from the landed data at ``source``.

    Each source gets its own folder, named by a hash of its full path, so that jobs over
    different inputs never mix their outputs and a rerun over the same input finds its
    own checkpoints again.
    """
    digest = hashlib.sha1(hadoop_path(spark, source)[1].toString().encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/huddle/v{LAYOUT_VERSION}/{digest}"
