"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from rainshed.llm import queries
from rainshed.llm.corpus import read_corpus
from rainshed.session import get_session

JOBS = {
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.shingle_groups,
    "near-vectors": queries.embedding_groups,
    "mix": queries.source_mix,
    "pack": lambda spark, data_dir: queries.pack_for_training(
        read_corpus(spark, data_dir)
    ),
}
TRAINED_SCANS = {
    "secrets": queries.secret_report,
    "personal-data": queries.personal_data_report,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rainshed.llm", description=__doc__)
    parser.add_argument("job", choices=[*JOBS, *TRAINED_SCANS, "shard"])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and the others"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--examples", help="for a scan: Parquet of labelled findings or texts"
    )
    args = parser.parse_args(argv)
    if (args.job in TRAINED_SCANS) != bool(args.examples):
        parser.error(
            f"--examples is needed for {' and '.join(TRAINED_SCANS)}, and only for them"
        )

    spark = get_session()
    if args.job == "shard":
        queries.document_shards(spark, args.tables, args.output)
    elif args.job in JOBS:
        JOBS[args.job](spark, args.tables).write.parquet(args.output)
    else:
        docs_df = read_corpus(spark, args.tables)
        examples_df = spark.read.parquet(args.examples)
        TRAINED_SCANS[args.job](docs_df, examples_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
