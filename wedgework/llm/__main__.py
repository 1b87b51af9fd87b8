"""Apply one operator on training text to a folder of tables, and write its report as Parquet."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException

from wedgework.llm import queries
from wedgework.session import session_builder
from wedgework.sources import text_folders
from wedgework.sources.files import HadoopPath

REPORTS = {
    "quality-rules": queries.quality_verdicts,
    "perplexity": queries.perplexity_verdicts,
    "url-filter": queries.url_verdicts,
    "line-dedup": queries.repeated_lines,
    "suffix-dedup": queries.repeated_passages,
    "near-dedup": queries.near_duplicate_classes,
    "decontamination": queries.benchmark_contamination,
    "bpe": queries.bpe_round_trip,
    "token-shards": queries.token_shard_contents,
    "warc": queries.archive_round_trip,
    "hard-negatives": queries.hard_negatives,
    "curriculum": queries.curriculum_mix,
    "token-alignment": queries.tokenizer_agreement,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Write one report and return the exit code: 0 on success, 1 on failure."""
    parser = argparse.ArgumentParser(
        prog="python -m wedgework.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:16} {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_path", help="a new folder for the report")
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()

    def write(staging_path: HadoopPath) -> None:
        text_folders.write_parquet(
            REPORTS[args.name](spark, args.data_dir), staging_path
        )

    try:
        text_folders.publish(HadoopPath(spark, args.output_path), write)
    except (OSError, ValueError, PySparkException) as error:
        print(f"wedgework: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
