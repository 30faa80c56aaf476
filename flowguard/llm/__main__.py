"""Run a predefined corpus query on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from flowguard.llm import queries
from flowguard.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.url_verdicts,
        queries.document_licenses,
        queries.quality_scores,
        queries.document_fingerprints,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.source_mix,
        queries.token_lengths,
        queries.encoded_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name}\n    {inspect.getdoc(q).splitlines()[0]}"
        for name, q in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="flowguard.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=list(QUERIES), metavar="name", help="see below")
    parser.add_argument("--tables", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"flowguard {args.name}")
    QUERIES[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
