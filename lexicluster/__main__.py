"""Command line: cluster a corpus and write the JSON report.

    python -m lexicluster CORPUS MODE K ITERATIONS OUTPUT [--format parquet|text]
    spark-submit --py-files lexicluster.zip lexicluster/__main__.py CORPUS MODE K ITERATIONS OUTPUT

CORPUS is a Parquet table (line_no, value) or, with --format text, a text
folder with one document per line.  MODE is W (k-means on word counts),
T (k-means on TF-IDF), K (k-means with a k-means|| start) or B (bisecting
k-means).  Arguments are checked before any data is read: a bad mode or k
writes nothing.
"""

from __future__ import annotations

import argparse

from lexicluster.plans.jobs import MODES, cluster_corpus, validate
from lexicluster.session import build_session
from lexicluster.sources.corpus import read_corpus, read_text_corpus


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexicluster", description=__doc__.splitlines()[0])
    parser.add_argument("corpus")
    parser.add_argument("mode", choices=MODES)
    parser.add_argument("k", type=int)
    parser.add_argument("iterations", type=int)
    parser.add_argument("output")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    parser.add_argument("--seed", type=int, default=None)
    parser.add_argument("--normalize", action="store_true",
                        help="scale TF-IDF documents to unit length (mode T)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    validate(args.mode, args.k)

    spark = build_session(args.master)
    if args.format == "parquet":
        docs = read_corpus(spark, args.corpus)
    else:
        docs = read_text_corpus(spark, args.corpus)
    cluster_corpus(spark, docs, args.mode, args.k, args.iterations, output_path=args.output,
                   seed=args.seed, normalize=args.normalize)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
