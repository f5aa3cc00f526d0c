"""Run one of the corpus queries on a data folder, and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from logweir.llm.queries import QUERIES
from logweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
