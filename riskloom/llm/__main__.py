"""Run a single corpus operator on a directory of tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from riskloom.llm import queries
from riskloom.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.token_files,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        if query in (queries.archived_pages, queries.token_files):
            subparser.add_argument(
                "--output", help="the new folder for the binary files"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    result = query(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
