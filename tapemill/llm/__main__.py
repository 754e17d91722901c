"""Run a predefined corpus query over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapemill.llm.queries import QUERIES
from tapemill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m tapemill.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents, pages or embeddings",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        spark or build_session(f"tapemill {args.name}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
