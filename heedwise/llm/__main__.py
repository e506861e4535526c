"""``python -m heedwise.llm``: list or run the corpus queries."""

import sys

from heedwise.cli import main
from heedwise.llm import queries
from heedwise.queries.catalog import discover_queries

if __name__ == "__main__":
    sys.exit(main(jobs={}, queries=discover_queries(queries)))
