"""Command-line entry point for the corpus plans: ``python -m feedworks.llm PLAN SNAPSHOT OUTPUT``."""

import argparse

from feedworks import scratch
from feedworks.catalog import get_public_functions
from feedworks.llm import plans
from feedworks.session import build_session


def main() -> None:
    available_plans = get_public_functions(plans)
    parser = argparse.ArgumentParser(
        prog="python -m feedworks.llm", description=plans.__doc__
    )
    parser.add_argument("plan", choices=available_plans)
    parser.add_argument(
        "snapshot",
        help="a folder with the Parquet tables documents, pages, labels and benchmark",
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args()
    spark = build_session(f"feedworks {args.plan}")
    with scratch.scope():
        available_plans[args.plan](spark, args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
