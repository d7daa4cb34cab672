"""End-to-end clustering jobs: corpus in, per-cluster report out.

Modes:
  W  k-means on word counts (seeded hash order, fixed rounds)
  T  k-means on natural-log TF-IDF (same loop)
  K  k-means with a k-means|| start on base-10 TF-IDF
  B  bisecting k-means on base-10 TF-IDF
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lexicluster.operators.kmeans import DEFAULT_SEED, STATE_FORMAT, kmeans
from lexicluster.operators.prepare import kept_corpus
from lexicluster.operators.report import ALGORITHM_LABELS, build_report
from lexicluster.plans.features import pack_tokens
from lexicluster.session import materialize
from lexicluster.session import state_path as shared_state_path
from lexicluster.sources.report_io import write_report

MODES = tuple(ALGORITHM_LABELS)

# Library-model modes use their own default seed.
LIBRARY_SEED = 42


def validate(mode: str, k) -> None:
    """Reject unknown modes and non-positive k before any work is done."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")


def lloyd_report(tokens: DataFrame, mode: str, k: int, iterations: int,
                 seed: int = DEFAULT_SEED, normalize: bool = False,
                 state_path: str | None = None, stop_after: int | None = None,
                 init: DataFrame | None = None):
    """Modes W and T: (report, KMeansResult) over a (doc_id, tokens) corpus."""
    kind = "counts" if mode == "W" else ("tfidf_ln_l2" if normalize else "tfidf_ln")
    packed = pack_tokens(tokens, kind, init)
    result = kmeans(packed, k, iterations, seed, init=init, state_path=state_path,
                    stop_after=stop_after)
    packed.docs.unpersist()
    report = build_report(ALGORITHM_LABELS[mode], result.assigned, result.centroids)
    return report, result


def run_state_key(*parts) -> str:
    """A stable name for the restart state of one set of job arguments."""
    return hashlib.sha1(":".join(str(p) for p in parts).encode()).hexdigest()[:16]


def cluster_corpus(spark: SparkSession, docs: DataFrame, mode: str, k: int,
                   iterations: int, output_path: str | None = None,
                   seed: int | None = None, normalize: bool = False,
                   resume_key: str | None = None) -> DataFrame:
    """Cluster a (doc_id, text) corpus and return (and optionally write) the report.

    Arguments are checked before anything runs, so a bad k or mode writes
    nothing.  k larger than the number of kept documents is also rejected
    before the report is written.  With ``resume_key`` the Lloyd modes save
    their centroids after every round under the shared folder and resume
    from there when run again with the same key.
    """
    validate(mode, k)
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    tokens = kept_corpus(docs, partitioned=False)
    if mode in ("W", "T"):
        state = None
        if resume_key is not None:
            key = run_state_key(STATE_FORMAT, resume_key, mode, k, iterations,
                                seed if seed is not None else DEFAULT_SEED, normalize)
            state = shared_state_path(spark, f"kmeans-{key}")
        report, _ = lloyd_report(tokens, mode, k, iterations,
                                 seed if seed is not None else DEFAULT_SEED,
                                 normalize=normalize, state_path=state)
    else:
        from lexicluster.plans.library_models import library_report

        report = library_report(tokens, mode, k, iterations,
                                seed if seed is not None else LIBRARY_SEED)
    report = materialize(report, "report")
    if output_path is not None:
        write_report(report, output_path)
    return report
