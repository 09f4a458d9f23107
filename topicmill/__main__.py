"""Command-line interface for the jobs that read state files: ``python -m topicmill JOB STATE...``."""

import argparse
import logging
from collections.abc import Sequence

from topicmill.jobs.bundle import write_bundle
from topicmill.jobs.importing import import_states
from topicmill.jobs.pooled import write_pooled
from topicmill.jobs.screening import screen_states
from topicmill.operators.ranking import TOP_WORDS
from topicmill.session import cluster_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its report or output directory."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = cluster_session(f"topicmill {args.job}")
    if args.job == "screen":
        screen_states(spark, args.states).orderBy("state_id").show(
            len(args.states), truncate=False
        )
        return
    output_dir = args.target_folder
    strict = not args.lenient
    if args.job == "bundle":
        output_dir = write_bundle(
            spark, args.states, output_dir, args.with_counts, args.top_words, strict
        ).folder
    elif args.job == "pooled":
        write_pooled(spark, args.states, output_dir, strict)
    else:
        import_states(spark, args.states, output_dir, strict=strict)
    print(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicmill")
    subparsers = parser.add_subparsers(dest="job", required=True)
    bundle_parser = subparsers.add_parser(
        "bundle", help="averaged weights, dictionary and top words"
    )
    bundle_parser.add_argument(
        "--with-counts", action="store_true", help="also write the mean counts"
    )
    bundle_parser.add_argument(
        "--top-words",
        type=int,
        default=TOP_WORDS,
        help="words per topic (default: %(default)s)",
    )
    bundle_parser.add_argument(
        "--target-folder", help="default: tm-bundle-YYYYMMDD-HHMMSS"
    )
    pooled_parser = subparsers.add_parser(
        "pooled", help="weights pooled over all tokens"
    )
    pooled_parser.add_argument(
        "--target-folder", default=".", help="default: the working directory"
    )
    import_parser = subparsers.add_parser(
        "import", help="a typed Parquet table of the states"
    )
    import_parser.add_argument("--target-folder", required=True)
    screen_parser = subparsers.add_parser(
        "screen", help="report which states are fit to combine"
    )
    for subparser in (bundle_parser, pooled_parser, import_parser):
        subparser.add_argument(
            "--lenient",
            action="store_true",
            help="read ids that a header lacks as null, with a warning",
        )
    for subparser in (bundle_parser, pooled_parser, import_parser, screen_parser):
        subparser.add_argument(
            "states", nargs="+", help="state files or folders of parts, in order"
        )
    return parser


if __name__ == "__main__":
    main()
